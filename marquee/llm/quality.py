"""Reject texts that are unlike the others of their language and source.

Each text gets counts (words, symbols, repeated lines and word windows) and from them a
vector of four ratios.  Two plain rules reject very short and very repetitive texts.  The others
are judged by their distance from the bulk of their language and source: centre and scatter come from
the minimum covariance determinant, the three quarters of the texts that lie
closest together, so that junk, however much of it there is up to a quarter, does not shift them.
Few texts say little about their scatter, so it is drawn towards that of the language, the less the more texts there are.
All steps are DataFrame expressions and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import table, written
from marquee.llm.words import SPACE, WORD

CORE = 0.75
STEPS = 4
STARTS = 3
# The scatter within the language's sources counts as much as this many texts of a source's own.
PRIOR = 50
LEAST_P = 1e-5
SHORT = 150
# How far apart texts may be at least in each ratio, where the bulk of them is equal.
FLOORS = {"length": 0.05, "symbols": 0.05, "repeats": 0.05, "marks": 0.03}
RATIOS = list(FLOORS)

# Words inside repeated three-word windows.  Only texts that repeat a window are looked at further:
# windows are sorted to find equal neighbours, and each of those covers three words.
REPEATED_WORDS = """
  transform(array(if(size(w) < 3, cast(array() as array<bigint>), transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))), h ->
    if(size(array_distinct(h)) = size(h), 0,
      transform(array(array_sort(transform(h, (x, i) -> struct(x, i)))), s ->
        size(array_distinct(flatten(transform(
          filter(s, (e, k) -> coalesce(e.x = get(s, k - 1).x, false) or coalesce(e.x = get(s, k + 1).x, false)),
          e -> array(e.i, e.i + 1, e.i + 2))))))[0]))[0]
"""


def counted(documents: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns as a struct ``row``, lang, source and the counts of each text.

    n_marks counts the characters of words that are not letters.
    """
    word_list = f"regexp_extract_all(coalesce(text, ''), '{WORD}', 0)".replace("\\", "\\\\")
    in_words = f"transform(array({word_list}), w -> struct(cast(size(w) as bigint) as n_words, cast({REPEATED_WORDS} as bigint) as n_repeat_words))[0]"
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.transform(F.array(lines), lambda a: F.size(a) - F.size(F.array_distinct(a)))[0],
        "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", "")),
    }
    rows = documents.select(F.struct(*keep).alias("row"), "lang", "source", F.expr(in_words).alias("c"), *[c.cast("long").alias(n) for n, c in counts.items()])
    return rows.select("row", "lang", "source", "c.*", *counts)


def _summed(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def with_scatter(moments: DataFrame) -> DataFrame:
    """Centres m_i and lower-triangular factors l_i_j of the scatter, from sums s_i, s_i_j over n rows."""
    out = moments.withColumns({f"m{i}": F.col(f"s{i}") / F.col("n") for i in range(4)})
    for i in range(4):
        for j in range(i + 1):
            cov = F.col(f"s{i}{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            rest = _summed([F.lit(0.0), *[F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)]])
            floor = FLOORS[RATIOS[i]] ** 2
            spread = F.sqrt(F.greatest(cov + floor - rest, F.lit(floor / 100)))
            out = out.withColumn(f"l{i}{j}", spread if i == j else (cov - rest) / F.col(f"l{j}{j}"))
    det = reduce(lambda a, b: a * b, [F.col(f"l{i}{i}") for i in range(4)])
    return out.withColumn("det", det)


def squared_distance() -> Column:
    """Squared Mahalanobis distance of a row's ratios, less for a short text, whose ratios vary more."""
    solved: list[Column] = []
    for i, name in enumerate(RATIOS):
        rest = _summed([F.lit(0.0), *[F.col(f"l{i}{k}") * solved[k] for k in range(i)]])
        solved.append((F.col(name) - F.col(f"m{i}") - rest) / F.col(f"l{i}{i}"))
    return _summed([y * y for y in solved]) * F.col("n_words") / (F.col("n_words") + SHORT)


def moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    sums = {f"s{i}": F.sum(a) for i, a in enumerate(RATIOS)}
    sums |= {f"s{i}{j}": F.sum(F.col(RATIOS[i]) * F.col(RATIOS[j])) for i in range(4) for j in range(i + 1)}
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[c.alias(k) for k, c in sums.items()])


def robust_scatter(rows: DataFrame) -> DataFrame:
    """Per cell, number and sums (see ``moments``) of the core of its rows (cell, n_words and the ratios).

    From several random halves of a cell, the core is refined: the rows nearest to the
    present centre, by the present scatter, give the next ones.  The start that ends with the smallest
    determinant is taken.  A cell's quantile of distances and its sums are
    mergeable aggregates, so a cell may hold any share of the rows.
    """
    starts = rows.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(STARTS))))
    half = F.pmod(F.xxhash64("start", *RATIOS, "n_words"), F.lit(2)) == 0
    fitted = with_scatter(moments(starts.where(half | (F.col("start") == 1)), ["cell", "start"]))
    for _ in range(STEPS):
        fitted = written(fitted.select("cell", "start", "det", *[f"m{i}" for i in range(4)], *[f"l{i}{j}" for i in range(4) for j in range(i + 1)]), "scatter")
        near = starts.join(fitted, ["cell", "start"]).withColumn("d", squared_distance()).select("cell", "start", "d", *RATIOS)
        edge = written(near.groupBy("cell", "start").agg(F.percentile_approx("d", CORE, 1000).alias("edge")), "edges")
        fitted = with_scatter(moments(near.join(edge, ["cell", "start"]).where("d <= edge"), ["cell", "start"]))
    columns = ["n", *[f"s{i}" for i in range(4)], *[f"s{i}{j}" for i in range(4) for j in range(i + 1)]]
    return fitted.groupBy("cell").agg(F.min(F.struct("det", "start", *columns)).alias("best")).select("cell", *[F.col("best")[c].alias(c) for c in columns])


def drawn_to_language(cores: DataFrame, languages: DataFrame) -> DataFrame:
    """The sums of ``cores`` with each cell's own centre, and its scatter mixed with that within all cells of its language (cell, language)."""
    pairs = [(i, j) for i in range(4) for j in range(i + 1)]
    centred = {f"c{i}{j}": F.col(f"s{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") for i, j in pairs}
    cores = written(cores.join(languages, "cell").withColumns(centred), "cores")
    within = cores.groupBy("language").agg(F.greatest(F.sum(F.col("n") - 1), F.lit(1)).alias("free"), *[F.sum(c).alias(f"w{c[1:]}") for c in centred])
    mixed = lambda i, j: (F.col(f"c{i}{j}") + PRIOR * F.col(f"w{i}{j}") / F.col("free")) / (F.col("n") + PRIOR)
    sums = {f"s{i}{j}": F.col("n") * mixed(i, j) + F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") for i, j in pairs}
    return cores.join(within, "language").withColumns(sums).select("cell", "n", *[f"s{i}" for i in range(4)], *sums)


def judge_quality(documents: DataFrame, keep: list[str], least_p: float = LEAST_P) -> DataFrame:
    """Per row of ``documents``, a struct ``row`` of the ``keep`` columns, its counts, base_failed, p_value and kept.

    A text fails the base rules with under 50 words, or with over half of its words in repeated
    three-word windows; so null, empty and blank texts fail.  The others are kept unless so
    distant a text has a chance of less than ``least_p``.  Each source is judged on its own
    in each language, however few texts it has there; a null language or source is one like any other.
    """
    rows = written(counted(documents, keep), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    words = F.col("n_words").cast("double")
    ratios = {"length": F.log(F.col("word_chars") / words), "symbols": F.col("n_symbols") / words, "repeats": F.col("n_repeat_words") / words, "marks": F.col("n_marks") / F.col("word_chars")}
    good = rows.where(~failed)
    key = lambda *columns: F.xxhash64(F.to_json(F.struct(*columns)))
    good = good.withColumns({"cell": key("lang", "source"), "language": key("lang")}).withColumns(ratios)
    cores = robust_scatter(good.select("cell", "n_words", *RATIOS))
    bulk = with_scatter(drawn_to_language(cores, good.select("cell", "language").distinct()))
    bulk = bulk.select("cell", *[f"m{i}" for i in range(4)], *[f"l{i}{j}" for i in range(4) for j in range(i + 1)])
    d = squared_distance()
    judged = good.join(written(bulk, "bulk"), "cell").withColumn("d", d)
    # The chi-squared tail with four degrees of freedom.
    judged = judged.withColumn("p_value", F.exp(-F.col("d") / 2) * (1 + F.col("d") / 2)).withColumn("kept", F.col("p_value") >= least_p)
    failing = rows.where(failed).withColumns({"p_value": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = ["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "p_value", "kept"]
    return judged.select(columns).unionByName(failing.select(columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    judged = judge_quality(table(spark, data_dir, "documents"), ["doc_id"])
    return judged.select("row.doc_id", *judged.columns[1:7], "kept", "p_value")

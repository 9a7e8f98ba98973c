"""Language identification, language-model scores and quality rules on small, made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.context_tree import DEPTH, costs, grams, levels, longest, text_bytes
from marquee.llm.language_id import fit, predict
from marquee.llm.quality import judge_quality
from marquee.llm.scoring import score_texts

SYLLABLES = {"xa": ["ka", "lo", "mi", "ter", "sun"], "xb": ["öst", "brü", "gen", "kt", "auf"], "xc": ["ção", "lho", "que", "ia", "des"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_held_out_languages_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.choice([4, 30, 200])), lang) for i in range(600) for lang in [sorted(SYLLABLES)[i % 3]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(table.where("doc_id < 400"))
    got = table.where("doc_id >= 400").select("lang", predict(model, F.col("text")).alias("p")).select("lang", "p.*").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.98 and all(0 <= r["score"] <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("漢字",), ("ka " * 100_000,)], "text string")
    assert [r[0] for r in odd.select(predict(model, F.col("text"))["lang_pred"]).collect()][:3] == ["und"] * 3
    nothing = fit(table.where("doc_id < 0"))
    assert {r[0] for r in table.limit(3).select(predict(nothing, F.col("text"))["lang_pred"]).collect()} == {"und"}


def test_unknown_languages_and_gibberish_are_rejected(spark):
    rng = random.Random(4)
    more = SYLLABLES | {"xd": ["wyz", "szc", "prz", "nie", "ow"], "xe": ["aa", "kki", "yy", "lla", "nen"]}
    words = lambda lang, n: " ".join("".join(rng.choice(more[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, words(lang, rng.choice([10, 40, 200])), lang, "clash") for i in range(1600) for lang in [sorted(more)[i % 4]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, accepted string")
    model = fit(table.where("doc_id < 1000"))
    # Made-up letter salad and texts in a language that was never learned.
    strange = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(400)) for _ in range(100)] + [words("xe", 80) for _ in range(100)]
    accepted = lambda df: np.mean([r[0] for r in df.select(predict(model, F.col("text"))["accepted"]).collect()])
    assert accepted(table.where("doc_id >= 1000")) >= 0.99
    assert accepted(spark.createDataFrame([(t,) for t in strange], "text string")) <= 0.05


def test_byte_probabilities_add_up_to_one():
    keys = grams(text_bytes(["abracadabra", "abc", "", "bad\x00"])[0])
    tree = levels(longest(*np.unique(keys, return_counts=True)), DEPTH, 0)
    for context in (b"abra", b"zzzz", b"\0\0\0\0"):
        every = (np.uint64(int.from_bytes(context, "big")) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** costs(tree, every)).sum(), 1, rel_tol=1e-4)


def plain_tree_scores(texts, learned):
    """Scores of ``texts`` by a context tree of dictionaries, built decision by decision."""
    coded = lambda t: bytes(DEPTH) + "".join(c.lower() if c.isascii() else c for c in t or "").encode() + b"\0"
    steps = lambda data: [(data[i - DEPTH : i], f"{data[i]:08b}", k) for i in range(DEPTH, len(data)) for k in range(8)]
    seen, longer = {}, {}
    for t in learned:
        for context, bits, k in steps(coded(t)):
            for d in range(DEPTH + 1):
                node = (context[DEPTH - d :], bits[:k])
                seen.setdefault(node, [0, 0])[int(bits[k])] += 1
                if d < DEPTH:
                    longer.setdefault(node, set()).add((context[DEPTH - d - 1 :], bits[:k]))
    own = lambda n: math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.lgamma(sum(n) + 1) - math.log(math.pi)
    weighted, stop = {}, {}
    for node in sorted(seen, key=lambda x: -len(x[0])):
        alone = own(seen[node])
        if node not in longer:
            weighted[node], stop[node] = alone, 1
            continue
        rest = sum(weighted[x] for x in longer[node])
        weighted[node] = np.logaddexp(alone, rest) - math.log(2)
        stop[node] = math.exp(alone - math.log(2) - weighted[node])
    out = []
    for t in texts:
        score = 0
        for context, bits, k in steps(coded(t)):
            p, trust, last = 0, 1, 0.5
            for d in range(DEPTH + 1):
                node = (context[DEPTH - d :], bits[:k])
                if node in seen:
                    last = (seen[node][int(bits[k])] + 0.5) / (sum(seen[node]) + 1)
                    p += trust * stop[node] * last
                    trust *= 1 - stop[node]
            score += math.log10(p + trust * last)
        out.append(score)
    return out


def test_scores_are_those_of_a_plain_context_tree(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, lang, rng.randrange(1, 60)), "clash") for i in range(60) for lang in [sorted(SYLLABLES)[i % 3]]]
    rows += [(60, None, ""), (61, "", ""), (62, "ZZ unseen \U0001f600", ""), (63, "one word", ""), (63, "one word", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, score string")
    want = plain_tree_scores([r[1] for r in rows], [r[1] for r in rows if r[0] % 5 != 2])
    for frequent in (0, 40, 1 << 18):
        got = score_texts(table, F.col("doc_id") % 5 != 2, ["doc_id"], frequent).collect()
        assert len(got) == len(rows)
        found = {r["row"]["doc_id"]: r["score"] for r in got}
        assert all(math.isclose(found[r[0]], w, rel_tol=1e-6) for r, w in zip(rows, want))


def test_base_scores_are_those_of_plain_counts(spark):
    rows = [(1, "The cat the END"), (2, "a cat"), (3, None), (4, ""), (5, "new Cat cat"), (6, "x\x0by é É"), (6, "x\x0by é É")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["row"]["doc_id"]: r for r in score_texts(table, F.col("doc_id") != 5, ["doc_id"]).collect()}
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split() + [0]
    counts = Counter(w for i, t in rows if i != 5 for w in lower(t))
    total, size = sum(counts.values()), len(counts)
    for i, t in rows:
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in lower(t))
        assert math.isclose(got[i]["base_score"], want, rel_tol=1e-9) and got[i]["score"] < 0
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(lower(t)), sum(counts[w] > 0 for w in lower(t)), total)
    assert score_texts(table.limit(0), F.lit(True), ["doc_id"]).count() == 0


def plain_counts(t):
    words = (t or "").split()
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + o for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for o in range(3)}
    lines = [line for line in (t or "").split("\n") if line.strip()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_outliers(spark):
    rng = random.Random(5)
    texts = [text(rng, "xa", rng.randrange(60, 300)) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in text(rng, "xa", 200).split()) for _ in range(20)]
    odd = [None, "", " \n ", "a b c a b c", "a a a a", "x y\n\nx y\nz", "one", "ka lo " * 20_000]
    rows = [(i, t, "xa", None if i % 2 else "s", "clash") for i, t in enumerate(texts + junk + odd)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    got = {r["row"]["doc_id"]: r for r in judge_quality(table, ["doc_id"]).collect()}
    for i, t, *_ in rows:
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == plain_counts(t)
    assert all(got[i]["kept"] for i in range(300) if not got[i]["base_failed"])
    assert not any(got[i]["kept"] for i in range(300, len(rows)))
    assert judge_quality(table.limit(0), ["doc_id"]).count() == 0


def test_a_small_source_is_judged_by_its_own_texts(spark):
    rng = random.Random(6)
    marked = lambda share: " ".join(w + "%" * (rng.random() < share) for w in text(rng, "xa", rng.randrange(100, 300)).split())
    rows = [(marked(0), f"prose {i % 5}", True) for i in range(600)] + [(marked(0.8), "marked", True) for _ in range(150)]
    rows += [(marked(0.8), f"prose {i % 5}", False) for i in range(10)]
    table = spark.createDataFrame([(i, t, "xa", s) for i, (t, s, _) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    got = {r["row"]["doc_id"]: r["kept"] for r in judge_quality(table, ["doc_id"]).collect()}
    assert got == {i: kept for i, (_, _, kept) in enumerate(rows)}

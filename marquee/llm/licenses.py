"""Find the licence each file is under, from its own text or from a licence file above it.

Whole licence files and header comments are compared with the full texts, standard headers and usual notices of known
licences by the cosine of sparse TF-IDF vectors; a word's weight follows from how many licences use it.  Where none is
close, single lines that speak of a licence are compared with the notices; there
a word's weight follows from how many such lines of the corpus hold it.  Files without a notice inherit the licence of the nearest directory upwards that has a licence
file.  All steps are DataFrame expressions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import written

UNKNOWN = "unknown"
LEAST_COSINE = 0.5
PASSAGE = r"(?i)\b(licen[sc]e|licen[sc]ed|spdx|copyright|copying|all rights reserved|public domain)\b"
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|copyright)([-_.].*)?$"
# Usual notices, as a text refers to its licence; several for one licence where the wording differs.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software (MIT License)"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Licensed under the simplified BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("EPL-2.0", "Made available under the terms of the Eclipse Public License 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("Proprietary", "All rights reserved."),
]
TEXTS = Path(__file__).parent / "licence_texts"
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.  This program is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {0} General Public License for more details.  You should have received a copy of the GNU {0} General Public License along with this program."""
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0  Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.  If a copy of the MPL was not distributed with
this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/  SPDX-License-Identifier: EPL-2.0"""),
    ("GPL-2.0", GNU_HEADER.format("", "2")), ("GPL-3.0", GNU_HEADER.format("", "3")), ("AGPL-3.0", GNU_HEADER.format("Affero", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser", "2.1")), ("LGPL-3.0", GNU_HEADER.format("Lesser", "3")),
    *[(name, f"GNU {kind} General Public License Version {version}") for name, kind, version in [
        ("GPL-2.0", "", "2, June 1991"), ("GPL-3.0", "", "3, 29 June 2007"), ("AGPL-3.0", "Affero", "3, 19 November 2007"),
        ("LGPL-2.1", "Lesser", "2.1, February 1999"), ("LGPL-3.0", "Lesser", "3, 29 June 2007")]],
]
# Licences whose text is that of another but for some clauses: the words these lack and the words they add.
SHARE = "ShareAlike SA compatible"
NONCOMMERCIAL = "NonCommercial NC primarily intended directed towards commercial advantage monetary compensation exchange digital file sharing payment"
NO_DERIVATIVES = "NoDerivatives ND"
VARIANTS = [
    ("AGPL-3.0", "GPL-3.0", "", "Remote Network Interaction prominently offer users interacting remotely opportunity receive server standard customary means facilitating copying November 19"),
    ("CC-BY-4.0", "CC-BY-SA-4.0", SHARE, ""), ("CC-BY-NC-4.0", "CC-BY-SA-4.0", SHARE, NONCOMMERCIAL), ("CC-BY-NC-SA-4.0", "CC-BY-SA-4.0", "", NONCOMMERCIAL),
    ("CC-BY-ND-4.0", "CC-BY-SA-4.0", SHARE + " adapter", NO_DERIVATIVES), ("CC-BY-NC-ND-4.0", "CC-BY-SA-4.0", SHARE + " adapter", f"{NO_DERIVATIVES} {NONCOMMERCIAL}"),
]
# Who holds the copyright says nothing about the licence.
HOLDER = r"(?im)^.*\bcopyright\s+(\(c\)|©|\d{4}|<year>|\[).*$"
GRANT = r"(?i)\b(licen[sc]e|licen[sc]ed|spdx|copyright|copying|public domain|permission|redistributions?)\b"


def terms(text: Column) -> Column:
    """Distinct lower-cased words and version numbers of a passage."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\d+(?:\.\d+)*"), F.lit(0)))


def passages(text: Column) -> Column:
    """Lines that speak of a licence, as arrays of terms."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(PASSAGE))
    return F.transform(lines, terms)


def words(text: str) -> set[str]:
    """The same as ``terms``, of a template."""
    return set(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", re.sub(HOLDER, "", text).lower()))


def templates() -> list[tuple[str, set[str]]]:
    """Licence and words of every full text, standard header and notice."""
    full = {path.name.removesuffix(".txt"): words(path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))}
    variants = [(name, full[base] - words(less) | words(more)) for name, base, less, more in VARIANTS]
    return [*full.items(), *variants, *[(name, words(text)) for name, text in HEADERS + NOTICES if name != "Proprietary"]]


def in_licence_file(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENCE_FILE)


def block(path: Column, text: Column) -> Column:
    """What may hold a whole licence or header: the comment a text begins with, or else all of it; null if it speaks of no grant."""
    start = F.regexp_replace(text, r"^\s+", "")
    until = lambda end: F.split(start, end, 2)[0]
    header = (
        F.when(start.startswith("/*"), until(r"\*/"))
        .when(start.startswith("<!--"), until("-->"))
        .when(start.rlike("^(#|//|--|;|%)"), until(r"\n(?!\s*(#|//|--|;|%))"))
        .otherwise(text)
    )
    whole = F.when(F.coalesce(in_licence_file(path), F.lit(False)), text).otherwise(header)
    return F.when(whole.rlike(GRANT), F.regexp_replace(whole, HOLDER, ""))


def licence_of_blocks(blocks: DataFrame) -> DataFrame:
    """(block, license, score) of the distinct ``blocks`` (block, terms) that are close to a template."""
    spark, known = blocks.sparkSession, templates()
    used = Counter(w for name in {n for n, _ in known} for w in set().union(*[ws for n, ws in known if n == name]))
    licences = len({n for n, _ in known})
    weight = {w: (math.log((licences + 1) / n) + 0.2) ** 2 for w, n in used.items()}
    holders = {w: [i for i, (_, ws) in enumerate(known) if w in ws] for w in used}
    table = spark.createDataFrame([(w, weight[w], [-1, *holders[w]]) for w in used], "term string, weight double, nos array<int>")
    norms = spark.createDataFrame([(i, name, math.sqrt(sum(weight[w] for w in ws))) for i, (name, ws) in enumerate(known)], "no int, license string, norm double")
    other = F.lit((math.log(licences + 1) + 0.2) ** 2)
    # Template -1 holds every word and so adds up to the block's own square.
    each = blocks.select("block", F.explode("terms").alias("term")).join(F.broadcast(table), "term", "left")
    each = each.select("block", F.coalesce("weight", other).alias("weight"), F.explode(F.coalesce("nos", F.array(F.lit(-1)))).alias("no"))
    common = each.groupBy("block", "no").agg(F.sum("weight").alias("common")).join(F.broadcast(norms), "no", "left")
    best = common.groupBy("block").agg(
        F.max(F.when(F.col("no") == -1, F.col("common"))).alias("square"),
        F.max(F.when(F.col("no") >= 0, F.struct((F.col("common") / F.col("norm")).alias("part"), "license"))).alias("best"),
    )
    return best.select("block", F.col("best.license").alias("license"), (F.col("best.part") / F.sqrt("square")).alias("score")).where(F.col("score") >= LEAST_COSINE)


def _cosine(found: Column, notice: Column) -> Column:
    total = lambda ws, weight: F.aggregate(ws, F.lit(0.0), lambda s, w: s + weight(w))
    common = total(notice["terms"], lambda t: F.when(F.array_contains(found["terms"], t["term"]), t["weight"]).otherwise(0.0))
    return common / F.sqrt(found["square"] * notice["square"])


def licence_of_texts(files: DataFrame) -> DataFrame:
    """``files`` (file_id, path, text) with own_license and score.

    The template most like the whole block decides, or else the notice most like one of the text's passages.  That all rights are
    reserved counts only where no licence is named.  A licence file that is like no template has an unknown licence.
    """
    spark = files.sparkSession
    told = F.coalesce(in_licence_file(F.col("path")) & F.col("text").rlike(r"\S"), F.lit(False)).alias("told")
    marked = files.select("file_id", "path", told, passages(F.col("text")).alias("passages"), block(F.col("path"), F.col("text")).alias("_block"))
    marked = written(marked.select("file_id", "path", "told", "passages", F.md5("_block").alias("block"), F.when(F.col("_block").isNotNull(), terms(F.col("_block"))).alias("terms")), "licence-passages")
    # Only the notices' own words need a corpus weight, a few dozen; any other word weighs as much as one never seen.
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "no int, license string, notice string").select("no", "license", terms(F.col("notice")).alias("terms"))
    known = notices.select(F.explode("terms").alias("term")).distinct()
    each = marked.select(F.explode("passages").alias("terms"))
    seen = each.select(F.explode("terms").alias("term")).join(F.broadcast(known), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    total = each.agg(F.count(F.lit(1)).alias("total"))
    square = F.pow(F.log((F.col("total") + 2) / (F.coalesce("n", F.lit(0)) + 1)) + 0.2, F.lit(2.0))
    weights = known.join(seen, "term", "left").crossJoin(total).select("term", square.alias("weight"), F.pow(F.log(F.col("total") + 2) + 0.2, F.lit(2.0)).alias("other"))

    sides = notices.select("license", "no", F.explode("terms").alias("term")).join(weights, "term")
    sides = sides.groupBy("license", "no").agg(F.collect_list(F.struct("term", "weight")).alias("terms"), F.sum("weight").alias("square"))
    table = sides.agg(F.collect_list(F.struct("license", "terms", "square")).alias("notices")).crossJoin(
        weights.agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("weights"), F.max("other").alias("other"))
    )
    table = written(table, "licence-notices")
    found = marked.where(F.size("passages") > 0).crossJoin(F.broadcast(table))
    weighed = F.transform("passages", lambda p: F.struct(
        p.alias("terms"), F.aggregate(p, F.lit(1e-9), lambda s, w: s + F.coalesce(F.element_at("weights", w), F.col("other"))).alias("square")))
    named = lambda score, licence: (score >= LEAST_COSINE) & (licence != "Proprietary")
    alike = lambda p, n: F.struct(named(_cosine(p, n), n["license"]).alias("named"), _cosine(p, n).alias("score"), n["license"].alias("license"))
    likeness = F.flatten(F.transform(weighed, lambda p: F.transform("notices", lambda n: alike(p, n))))
    found = found.select("file_id", "path", "told", "block", F.array_max(likeness).alias("best"))
    sure = F.col("best.score") >= LEAST_COSINE
    found = found.select("file_id", "path", "told", "block", F.when(sure, F.col("best.license")).alias("own_license"), F.when(sure, F.col("best.score")).alias("score"))
    none = marked.where(F.size("passages") == 0).select("file_id", "path", "told", "block", F.lit(None).cast("string").alias("own_license"), F.lit(None).cast("double").alias("score"))
    lines = found.unionByName(none)

    blocks = marked.where("block is not null").groupBy("block").agg(F.first("terms").alias("terms"))
    whole = written(licence_of_blocks(blocks), "licence-blocks").select("block", F.col("license").alias("_license"), F.col("score").alias("_score"))
    decided = lines.where("block is not null").join(whole, "block", "left")
    decided = decided.select("file_id", "path", "told", F.coalesce("_license", "own_license").alias("own_license"), F.coalesce("_score", "score").alias("score"))
    decided = decided.unionByName(lines.where("block is null").drop("block"))
    own = F.coalesce("own_license", F.when(F.col("told"), F.lit(UNKNOWN)))
    return decided.select("file_id", "path", own.alias("own_license"), "score")


def scan_licences(files: DataFrame) -> DataFrame:
    """One row per row of ``files`` (file_id, path, text): license, score and inherited_from.

    inherited_from names the directory whose licence file decides, and is null for a file's own notice.  A
    file without either, or with a null path and no notice, has a null license.  Of several licence files in a directory the surest counts.
    A licence file with text that is like no known licence has the license ``unknown``, and so do the files that it is nearest to.  Repeated rows stay.
    """
    own = written(licence_of_texts(files), "own-licences")
    directory = F.regexp_replace(F.regexp_replace("path", r"^/+", ""), r"/*[^/]*$", "")
    own = own.withColumn("directory", directory)
    licensed = own.where(in_licence_file(F.col("path")) & F.col("own_license").isNotNull())
    licensed = licensed.groupBy(F.col("directory").alias("above")).agg(F.max(F.struct("score", "own_license")).alias("best"))
    # The directories above each distinct directory, itself included, joined with those that have a licence.
    steps = F.split("directory", "/+")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    near = own.where(F.col("own_license").isNull() & F.col("directory").isNotNull()).select("directory").distinct()
    near = near.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
    near = near.groupBy("directory").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "best")).alias("near"))
    inherits = own.where(F.col("own_license").isNull()).join(near, "directory", "left")
    inherits = inherits.select("file_id", "path", F.col("near.best.own_license").alias("license"), F.col("near.best.score").alias("score"), F.col("near.above").alias("inherited_from"))
    has = own.where(F.col("own_license").isNotNull())
    return has.select("file_id", "path", F.col("own_license").alias("license"), "score", F.lit(None).cast("string").alias("inherited_from")).unionByName(inherits)

"""Licence texts found by the digest of their canonical form."""

from __future__ import annotations

import re
from collections import defaultdict
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""
_GPL_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""

#: Notices by which documents name their licence, each a text of its own.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", _APACHE_HEADER],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        _GPL_HEADER.format(3),
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only", _GPL_HEADER.format(2)],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "All-Rights-Reserved": ["All rights reserved."],
}

#: Spellings that mean the same in a licence, each with the one that stands for both.
EQUIVALENTS = {
    "licence": "license",
    "licenced": "licensed",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "initialis": "initializ",
    "favour": "favor",
    "labour": "labor",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "fulfilment": "fulfillment",
    "programme": "program",
    "non commercial": "noncommercial",
    "sub license": "sublicense",
    "per cent": "percent",
    "https": "http",
}

#: Runs of ASCII punctuation and blanks; characters one by one, which Java matches several
#: times faster than ranges.
_PUNCTUATION = r"""[ \t\r\f\x0B!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"""

#: Lines that state a copyright, told from lines of a licence that begin with the same words.
_COPYRIGHT = (
    r"(?m)^[ \t]*(?:copyright\b(?![ \t]*$|[,.;)\"-]|[ \t]+(?:and|or|in|on|to|if|is|are|the software|the library|notices?|holders?"
    r"|owners?|licen[cs]es?|laws?|statements?|treaty|disclaimers?|permission|status|interests?|infringement|ownership|rights?|protection|doctrines?)\b)"
    r"|\(c\)[ \t]*(?:copyright|\d)|©)[^\n]*$"
)


def canonical_lines(text: Column) -> Column:
    """The text's lines in lower case with one space between words, without punctuation, empty
    lines and copyright lines, and with one spelling for equivalent ones."""
    plain = F.lower(text)
    plain = F.regexp_replace(plain, _COPYRIGHT, "")
    plain = F.regexp_replace(plain, _PUNCTUATION, " ")
    for spelling, usual in EQUIVALENTS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def full_texts() -> list[tuple[str, str]]:
    """The built-in licence texts as pairs of licence and text. Copies often lack the title, the
    instructions behind the terms or the numbers of the clauses, and those above a preamble
    give several addresses, so each of these forms is a text of its own."""
    found = set()
    for file in (resources.files("tallyspark.llm") / "licence_texts").iterdir():
        text = file.read_text("utf-8").strip()
        terms = re.match(r"(?s).*?END OF TERMS AND CONDITIONS", text)
        for form in {text, terms[0] if terms else text}:
            starts = [0, form.index("\n\n"), *(m.start() for m in re.finditer(r"(?m)^ *Preamble$", form))]
            for part in (form[start:] for start in starts):
                found |= {(file.name.removesuffix(".txt"), x) for x in (part, re.sub(r"(?m)^ *\d\. ", "", part))}
    return sorted(found)


def known_texts(spark: SparkSession) -> DataFrame:
    """The built-in notices and full licence texts as rows of licence and text."""
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows + full_texts(), "licence string, text string")


def _opening(line: Column) -> Column:
    """The first two words of a line, or its only one."""
    return F.substring_index(line, " ", 2)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Looks up known licence texts (columns licence and text) in documents.

    Both sides are brought to their canonical form, hashed, and joined by the digest. What is
    looked up is every run of whole lines, from one line to the entire document, however the
    text is wrapped. Only runs that begin with the words and have the length of a known text are
    hashed, which drops nothing: equal texts agree in both.

    Returns one row for each document row and licence found: doc_id, licence, and whole_text
    (the document is nothing but this licence). Null and empty texts match nothing.
    """
    known = known.select("licence", F.array_join(canonical_lines(F.col("text")), " ").alias("canonical")).where("canonical != ''")
    sizes = defaultdict(set)
    for opening, size in known.select(_opening(F.col("canonical")), F.length("canonical")).distinct().collect():
        sizes[opening].add(size)
        sizes[opening.split(" ")[0]].add(size)  # the text's first line may be one word
    if not sizes:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit(False).alias("whole_text")).where("false")
    by_opening = F.create_map(*(x for opening, some in sizes.items() for x in (F.lit(opening), F.array(*map(F.lit, sorted(some))))))

    def run(place: Column, size: Column) -> Column:
        """The lines from a place on that have this length together, or null."""
        after = F.concat(F.array_join(F.slice("lines", place + 1, F.floor(size / 2).cast("int") + 1), "\n"), F.lit("\n"))
        text = F.when(F.substring(after, size + 1, F.lit(1)) == "\n", F.replace(F.left(after, size), F.lit("\n"), F.lit(" ")))
        return F.struct(text.alias("text"), ((place == 0) & (size == F.col("length"))).alias("whole"))

    def runs(line: Column, place: Column) -> Column:
        some = F.transform(F.element_at(by_opening, _opening(line)), lambda size: run(place, size))
        return F.when(_opening(line).isin(list(sizes)), F.filter(some, lambda r: r["text"].isNotNull()))

    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), canonical_lines(F.col("text")).alias("lines"))
    lines = lines.withColumn("length", F.length(F.array_join("lines", " ")))
    begun = F.filter(F.transform("lines", runs), lambda r: r.isNotNull())
    found = lines.select("doc_id", "row", F.explode(F.flatten(begun)).alias("run"))
    found = found.select("doc_id", "row", F.sha2("run.text", 256).alias("digest"), F.col("run.whole").alias("whole"))
    digests = known.select("licence", F.sha2("canonical", 256).alias("digest")).distinct()
    found = found.join(F.broadcast(digests), "digest").groupBy("row", "doc_id", "licence").agg(F.max("whole").alias("whole_text"))
    return found.drop("row")

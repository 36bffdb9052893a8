"""Licence scan: canonical digests of entire texts looked up among known licences.

Only built-in DataFrame functions run. A text is brought to a canonical form, in which
letter case, punctuation, line breaks, copyright statements and equivalent spellings no longer
matter, and its digest is joined with the digests of known licence texts.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence matching treats as equal: found word, canonical word.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "organisation": "organization",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "fulfil": "fulfill",
    "whilst": "while",
    "merchantibility": "merchantability",
    "noninfringement": "non infringement",
    "noncommercial": "non commercial",
    "sublicence": "sublicense",
    "https": "http",
    "v2": "version 2",
    "v3": "version 3",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Published licence texts, each named by its SPDX identifier; what follows an underscore tells wordings apart.
TEXTS = Path(__file__).parent / "licence_texts"
#: Ends the terms of some licences; advice on how to apply them follows.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}


def published_texts() -> list[tuple[str, str]]:
    """Licence and text of all published texts, also without list numbers, with a title, and without what follows the terms."""
    found = []
    for path in sorted(TEXTS.glob("*.txt")):
        licence, text = path.stem.split("_")[0], path.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        forms = [text, terms, terms + end]
        if licence in TITLES:
            forms += [re.sub(r"(?m)^\s*\d\. ", "", text)]
            forms += [f"{title}\n{form}" for title in TITLES[licence] for form in forms]
        found += [(licence, form) for form in dict.fromkeys(forms)]
    return found


#: Known licence texts and the one-sentence notices that name a licence, by SPDX identifier.
KNOWN_LICENCES = [
    ("MIT", MIT),
    ("MIT", "The MIT License\n" + MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    *published_texts(),
]

#: How licence texts go on after a copyright statement, which may then run over several lines.
AFTER_COPYRIGHT = (r"\b(permission\s+(is\s+hereby|to\s+use)|redistribution\s+and\s+use|everyone\s+is\s+permitted"
                   r"|this\s+(program|library)\b|gnomovision\s+comes)")
#: The word with a sign, year or placeholder, or a sign alone, and the owner after it; or the reserved rights alone on a line.
COPYRIGHT = (r"(?im)(\bcopyright[ \t:]*(\(c\)|©|[\[<{]|(19|20)\d\d)|©|\(c\)[ \t]*(19|20)\d\d)"
             r"([\s\S]{0,1000}?(?=" + AFTER_COPYRIGHT + r")|.*?(?=$|\b(licen[cs]ed|released) under))"
             r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$")
NOT_WORDS = r"[^\p{L}\p{N}]+"


def with_digest(texts: DataFrame, text_column: str) -> DataFrame:
    """Add ``digest``, the SHA-256 of the entire canonical text; null where no word remains."""
    spelled = F.col("_canonical")
    for found, canonical in EQUIVALENT_SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{found}\b", canonical)
    any_spelling = rf"\b({'|'.join(EQUIVALENT_SPELLINGS)})\b"
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(F.col(text_column), COPYRIGHT, " ")), NOT_WORDS, " "))
    return (texts.withColumn("_canonical", words)
            .withColumn("_canonical", F.when(F.col("_canonical").rlike(any_spelling), spelled).otherwise(F.col("_canonical")))
            .withColumn("digest", F.when(F.col("_canonical") != "", F.sha2("_canonical", 256))).drop("_canonical"))


def known_licences(spark: SparkSession, licences: list[tuple[str, str]] = KNOWN_LICENCES) -> DataFrame:
    """``digest, licence`` of the known texts, one row per distinct digest; as small as the list."""
    rows = spark.createDataFrame(licences, "licence string, body string")
    return with_digest(rows, "body").groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, licences: DataFrame | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_licence, licences, n_licences``.

    ``text_licence`` is the licence that the document's entire text is, else null. ``licences``
    lists, in order and once each, those that are the text, one of its paragraphs or one of its lines.
    Null and empty texts have none. Rows that share an id (repeated rows, null ids) are reported
    as one. An empty table gives an empty result.
    """
    known = known_licences(docs.sparkSession) if licences is None else licences
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n[ \t\r]*\n"), F.split(text, r"\n")))
    parts = docs.select(F.col(id_column).alias("doc_id"), F.posexplode(parts).alias("part", "body"))
    found = with_digest(parts, "body").select("doc_id", "part", "digest").join(known, "digest", "left")
    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("part") == 0, F.col("licence"))).alias("text_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences")).withColumn("n_licences", F.size("licences").cast("long"))

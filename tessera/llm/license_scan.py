"""License scans: recognise texts that are a known license, by a digest of their normal form."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
#: Texts of known licenses, without their titles.
LICENSES = {
    "MIT": MIT,
    "BSD-2-Clause": BSD + BSD_AS_IS,
    "BSD-3-Clause": BSD + BSD_NAMES + BSD_AS_IS,
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies.\n" + AS_IS,
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n" + AS_IS,
}
#: Names of the short licenses in title lines.
TITLES = {
    "MIT": ("MIT", "Expat", "MIT Expat"),
    "BSD-2-Clause": ("BSD", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD", "BSD 2-Clause Simplified"),
    "BSD-3-Clause": ("BSD", "BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD", "BSD 3-Clause New or Revised"),
    "ISC": ("ISC",),
    "0BSD": ("0BSD", "BSD Zero Clause", "Zero-Clause BSD", "BSD 0-Clause"),
}
#: Longer licenses, titles included: a file ``<name>.txt`` each.
LONG_LICENSES = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")
#: Instructions for use may follow it, and are often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: A line that names an owner. A line of a license that merely begins with the word has neither a year nor a sign.
COPYRIGHT_LINE = r"(?m)^\W*(copyright\s*(\(c\)|©|[\d<\[])|©|\(c\)\s*[\d<\[]|all rights reserved\W*$)[^\n]*$"
#: Spellings that mean the same.
EQUIVALENT = {"licence": "license", "organisation": "organization", "and or": "and", "sub license": "sublicense"}


def digest(text: Column) -> Column:
    """SHA-256 of a text without copyright lines, case, punctuation and spelling variants."""
    form = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, " ")
    form = F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))
    for variant, usual in EQUIVALENT.items():
        form = F.regexp_replace(form, rf"\b{variant}\b", usual)
    return F.sha2(form.cast("binary"), 256)


def known_texts() -> list[tuple[str, str]]:
    """``(license, text)`` for every usual form of the known licenses: with and
    without a title line, list numbers or instructions for use, and with web addresses of either kind."""
    forms = []
    for name, text in LICENSES.items():
        titles = {"", "License"}.union(*({t, f"{t} License", f"The {t} License", f"{t} License ({t})", f"The {t} License ({t})"} for t in TITLES[name]))
        forms += [(name, f"{title}\n\n{body}") for title in sorted(titles) for body in (text, re.sub(r"(?m)^\d\. ", "* ", text))]
    for name in LONG_LICENSES:
        text = files("tessera.llm").joinpath("licenses", f"{name}.txt").read_text("utf-8")
        for form in {text.replace("https:", "http:"), text.replace("http:", "https:"), text}:
            terms, end, _ = form.partition(END_OF_TERMS)
            forms += [(name, part) for part in {form, terms, terms + end}]
    return forms


def find_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``digest`` and ``license``: the name in ``known (license, text)`` of the whole text, else null.

    Null and empty texts match only an empty license. Of equal licenses the first name counts.
    """
    names = known.select(digest(F.col("text")).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))
    return docs.drop("digest", "license").withColumn("digest", digest(F.col(text))).join(names, "digest", "left")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are the text of a known license."""
    known = spark.createDataFrame(known_texts(), "license string, text string")
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), known).select("doc_id", "digest", "license")

"""Known licences and licence notices in texts, found by digests of their canonical form.

Texts that differ only in case, punctuation, white space, copyright lines or equivalent spellings
have one canonical form. Whole texts, and their single lines, are looked up by its digest, so
the cost does not depend on the number or length of the known licences, and nothing is compared
in part: a line that only mentions a licence is no match."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents, stored

# Spellings that mean the same in a licence, after lower-casing.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "https": "http", "organisation": "organization", "favour": "favor", "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment", "whilst": "while", "noncommercial": "non commercial", "v2": "version 2",
    "v3": "version 3",
}

# Licence id and a notice that stands for it.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]


# Title lines that short licences carry or lack; the long ones begin with theirs.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License',
                     "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License',
                     "New BSD License", "Modified BSD License", "BSD License", "The BSD License"],
    "Zlib": ["zlib License", "The zlib License", "zlib/libpng license"],
    "Unlicense": ["The Unlicense", "Unlicense"],
}
# Addresses under which the Free Software Foundation stands in copies of its older licences.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
             "675 Mass Ave, Cambridge, MA 02139, USA"]


def _forms(license_id: str, text: str) -> set[str]:
    """A standard text with and without its title, its appendix and its list numbers."""
    if license_id in TITLES:
        bodies = {text, re.sub(r"(?m)^\s*[0-9]\.\s", "", text)}
        return bodies | {f"{title}\n\n{body}" for title in TITLES[license_id] for body in bodies}
    starts = {text, text.strip().split("\n\n", 1)[1]}
    ends = {end for start in starts for end in (
        start, *(start[:at] for m in re.finditer(r"(?m)^\s*END OF TERMS AND CONDITIONS", start) for at in (m.start(), m.end())))}
    address = r"51\s+Franklin\s+Street,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
    return ends | {re.sub(address, other, end) for end in ends for other in ADDRESSES}


# Licence id and a text or notice that stands for it.
KNOWN = NOTICES + [
    (file.name.removesuffix(".txt"), form)
    for file in sorted(files("larkspur.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    for form in sorted(_forms(file.name.removesuffix(".txt"), file.read_text("utf-8")))]

# A line that claims a copyright. Lines of a licence itself can begin with these words too, and go
# on otherwise, wherever the text is broken.
CLAIM = (r"(?m)^[^\p{L}\n]*(?:©|\(c\)(?![^\p{L}\p{N}\n]*+(?:the\b|under\b|you\b|representations\b|$))"
         r"|copyright\b(?![^\p{L}\p{N}\n]*+(?:(?:holders?|notices?|and|laws?|owners?|ownership|interest|line|disclaimer"
         r"|resulting|on|permission|licen[sc]es?|also|like|those|treaty|are|if|or|of|doctrines|patent|statement"
         r"|the (?:software|program|library|work))\b|$)))[^\n]*+$|^\W*all rights reserved\W*?$")
# The only words of the BSD licences that name the holder.
HOLDER = r"neither the names? of (?:\S++ ){1,20}?nor the names of"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces between them, without copyright lines, punctuation and
    the holder's name, in one spelling."""
    text = F.regexp_replace(F.lower(text), CLAIM, "")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]++", " "))
    text = F.regexp_replace(text, HOLDER, "neither the name of the copyright holder nor the names of")
    spelling = F.create_map(*(F.lit(s) for pair in SPELLINGS.items() for s in pair))
    respelled = F.array_join(F.transform(F.split(text, " "), lambda w: F.coalesce(F.element_at(spelling, w), w)), " ")
    return F.when(text.rlike(r"\b(?:" + "|".join(SPELLINGS) + r")\b"), respelled).otherwise(text)


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of ``known`` (license, text) in ``docs`` (doc_id, text, any other columns).

    Returns one row per doc_id with a licence: doc_id, licenses (ids in order, without repeats)
    and whole_text, true if a whole text is one. Null texts and texts without a word have none.
    Spark sends the digests of the known texts to all tasks if they are few."""
    digests = stored(known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license")
                     .where(F.length(canonical(F.col("text"))) > 0).distinct(), "licenses")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"(?i)licen[sc]e|released|rights|public domain"))
    text = F.array(F.struct(F.col("text").alias("text"), F.lit(True).alias("whole")))
    parts = docs.select("doc_id", F.inline(F.concat(text, F.transform(
        lines, lambda line: F.struct(line.alias("text"), F.lit(False).alias("whole"))))))
    return (parts.select("doc_id", "whole", F.sha2(canonical(F.col("text")), 256).alias("digest"))
            .join(digests, "digest").groupBy("doc_id")
            .agg(F.array_join(F.sort_array(F.collect_set("license")), ",").alias("licenses"),
                 F.max("whole").alias("whole_text")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or name on a line of their own, one of the licences in KNOWN."""
    return find_licenses(documents(spark, data_dir), spark.createDataFrame(KNOWN, "license string, text string"))

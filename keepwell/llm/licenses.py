"""Finding licence statements in texts by ordered signature rules."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.sources.tables import read_table


class Rule(NamedTuple):
    """A signature: words in lower case, one space between them, as a regular expression.

    Rules of a lower ``tier`` come first. ``keyword`` is text that every match holds;
    ``base`` rules are never suppressed.
    """

    label: str
    tier: int
    keyword: str
    pattern: str
    base: bool = False


BASE_PHRASES = (
    Rule("cc-by", 3, "cc by", "cc by", True),
    Rule("gpl", 3, "general public license", "general public license", True),
    Rule("reserved", 3, "all rights reserved", "all rights reserved", True),
)

# Licences: label, keyword, and the names that notices use for them.
LICENSES = (
    ("0bsd", "bsd", "(?:zero clause bsd|0bsd|bsd zero clause)(?: licen[cs]e)?"),
    ("afl-3.0", "academic free", "academic free licen[cs]e(?: v(?:ersion)?)?(?: 3(?: 0)?)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public licen[cs]e(?: v(?:ersion)?)?(?: 3(?: 0)?)?"),
    ("apache-1.1", "apache", "apache (?:software )?licen[cs]e (?:v(?:ersion)? )?1 1"),
    ("apache-2.0", "apache", "apache (?:software )?licen[cs]e(?: v(?:ersion)?)?(?: 2(?: 0)?)?"),
    ("artistic-2.0", "artistic", "(?:perl )?artistic licen[cs]e(?: v(?:ersion)?)?(?: 2(?: 0)?)?"),
    ("blueoak-1.0.0", "blue oak", "blue oak model licen[cs]e(?: 1 0 0)?"),
    ("bsd-2-clause", "bsd", "(?:(?:simplified|freebsd|2 clause) bsd|bsd 2 clause)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", "(?:(?:new|modified|revised|3 clause) bsd|bsd 3 clause)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", "(?:(?:original|4 clause) bsd|bsd 4 clause)(?: licen[cs]e)?"),
    ("bsl-1.0", "boost", "boost software licen[cs]e(?: v(?:ersion)?)?(?: 1(?: 0)?)?"),
    ("busl-1.1", "business source", "business source licen[cs]e(?: v(?:ersion)?)?(?: 1(?: 1)?)?"),
    ("cc-by-3.0", "3 0", "(?:cc by|creative commons attribution)(?: licen[cs]e)? 3 0(?: unported)?"),
    ("cc-by-4.0", "4 0", "(?:cc by|creative commons attribution)(?: licen[cs]e)? 4 0(?: international)?"),
    ("cc-by-nc-4.0", "4 0", "(?:cc by nc|creative commons attribution non ?commercial) 4 0(?: international)?"),
    ("cc-by-nc-nd-4.0", "4 0", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s) 4 0(?: international)?"),
    ("cc-by-nc-sa-4.0", "4 0", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike) 4 0(?: international)?"),
    ("cc-by-nd-4.0", "4 0", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s) 4 0(?: international)?"),
    ("cc-by-sa-3.0", "3 0", "(?:cc by sa|creative commons attribution share ?alike) 3 0(?: unported)?"),
    ("cc-by-sa-4.0", "4 0", "(?:cc by sa|creative commons attribution share ?alike) 4 0(?: international)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "common development", "common development and distribution licen[cs]e(?: 1 0)?"),
    ("cecill-2.1", "cecill", "cecill(?: free software licen[cs]e)?(?: 2 1)?"),
    ("cpl-1.0", "common public", "common public licen[cs]e(?: 1 0)?"),
    ("ecl-2.0", "educational community", "educational community licen[cs]e(?: 2 0)?"),
    ("elastic-2.0", "elastic", "elastic licen[cs]e(?: 2(?: 0)?)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e (?:v(?:ersion)? )?1 0"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e(?: v(?:ersion)?)?(?: 2(?: 0)?)?"),
    ("eupl-1.2", "european union", "european union public licen[cs]e(?: 1 2)?"),
    ("fdl-1.3", "free documentation", "(?:gnu )?free documentation licen[cs]e(?: v(?:ersion)?)?(?: 1 [123])?"),
    ("gpl-2.0", "general public license", "(?:gnu )?general public license (?:v(?:ersion)? )?2(?: 0)?"),
    ("gpl-3.0", "general public license", "(?:gnu )?general public license (?:v(?:ersion)? )?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:v(?:ersion)? ?)?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:v(?:ersion)? ?)?3(?: 0)?"),
    ("hpnd", "historical permission", "historical permission notice and disclaimer"),
    ("isc", "isc", "isc licen[cs]e"),
    ("lgpl-2.1", "lesser general", "(?:gnu )?lesser general public licen[cs]e (?:v(?:ersion)? )?2 1"),
    ("lgpl-3.0", "lesser general", "(?:gnu )?lesser general public licen[cs]e(?: v(?:ersion)?)?(?: 3(?: 0)?)?"),
    ("lppl-1.3c", "latex", "latex project public licen[cs]e(?: 1 3c?)?"),
    ("mit", "mit", "mit licen[cs]e"),
    ("mit-0", "mit no", "mit no attribution(?: licen[cs]e)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e (?:v(?:ersion)? )?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e(?: v(?:ersion)?)?(?: 2(?: 0)?)?"),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software licen[cs]e(?: v?2)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("odbl-1.0", "open database", "open (?:data commons open )?database licen[cs]e(?: 1 0)?"),
    ("odc-by-1.0", "open data commons", "open data commons attribution licen[cs]e(?: 1 0)?"),
    ("ofl-1.1", "open font", "(?:sil )?open font licen[cs]e(?: 1 1)?"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("osl-3.0", "open software", "open software licen[cs]e(?: 3 0)?"),
    ("pddl-1.0", "public domain dedication", "public domain dedication (?:and|) ?licen[cs]e(?: 1 0)?"),
    ("php-3.01", "php", "php licen[cs]e(?: 3 01)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("psf-2.0", "python software", "python software foundation licen[cs]e(?: 2(?: 0)?)?"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("qpl-1.0", "q public", "q public licen[cs]e(?: 1 0)?"),
    ("sspl-1.0", "server side", "server side public licen[cs]e(?: 1(?: 0)?)?"),
    ("unlicense", "unlicen", "(?:the )?unlicen[cs]e"),
    ("upl-1.0", "universal permissive", "universal permissive licen[cs]e(?: 1 0)?"),
    ("vim", "vim", "vim licen[cs]e"),
    ("wtfpl", "wtfpl", "wtfpl(?: 2)?"),
    ("x11", "x11", "x11 licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("zpl-2.1", "zope", "zope public licen[cs]e(?: 2 [01])?"),
)
# Words between two clauses of a licence text, such as names of holders.
GAP = "(?: [^ ]++){0,250}?"
_MIT = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_MIT_FILES = _MIT + " and associated documentation files(?: the software)?"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_BSD_ENDORSE = GAP + " endorse or promote products derived from this software without specific prior written permission"
_GNU = "free software you can redistribute it and or modify it under the terms of the gnu "
_FSF = " as published by the free software foundation (?:either )?version "

# Licences by sentences of their own texts and standard notices: label, keyword, wording.
# A longer wording covers a shorter one inside it, so variants include what they share.
WORDINGS = (
    ("0bsd", "with or without fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("agpl-3.0", "free software", _GNU + "affero general public license" + _FSF + "3"),
    ("agpl-3.0", "network server software", "specifically designed to ensure cooperation with the community in the case of network server software"),
    ("apache-1.1", "end user documentation", "the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    ("apache-2.0", "each contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|except as stated in this section patent) license"),
    ("artistic-2.0", "standard version", "you are permitted to use the standard version and create and use modified versions for any purpose without restriction"),
    ("blueoak-1.0.0", "each contributor", "each contributor licenses you to do everything with this software that would otherwise infringe that contributor s copyright in it"),
    ("bsd-4-clause", "redistribution and use", _BSD + GAP + " all advertising materials mentioning features or use of this software must display the following acknowledge?ment" + _BSD_ENDORSE),
    ("bsd-3-clause", "redistribution and use", _BSD + _BSD_ENDORSE),
    ("bsd-2-clause", "redistribution and use", _BSD + GAP + " materials provided with the distribution this software is provided by"),
    ("bsd", "redistribution and use", _BSD),
    ("bsl-1.0", "permission is hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("busl-1.1", "non production use", "the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("cc0-1.0", "affirmer hereby", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cddl-1.0", "subject to the terms", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("elastic-2.0", "managed service", "you may not provide the software to third parties as a hosted or managed service"),
    ("fdl-1.3", "this document", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl-2.0", "free software", _GNU + "general public license" + _FSF + "2"),
    ("gpl-2.0", "freedom to share", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3.0", "free software", _GNU + "general public license" + _FSF + "3"),
    ("gpl-3.0", "copyleft license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("hpnd", "without fee", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("isc", "with or without fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-2.1", "free software", _GNU + "lesser general public license" + _FSF + "2 1"),
    ("lgpl-3.0", "free software", _GNU + "lesser general public license" + _FSF + "3"),
    ("lgpl-3.0", "incorporates the terms", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("lppl-1.3c", "this work may be", "this work may be distributed and or modified under the conditions of the latex project public license"),
    ("mit-0", "permission is hereby", _MIT_FILES + " to deal in the software without restriction" + GAP + " to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("ncsa", "permission is hereby", _MIT_FILES + " to deal with the software without restriction"),
    ("mit", "permission is hereby", _MIT),
    ("mit", "this permission notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ofl-1.1", "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("openssl", "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php-3.01", "php", "this product includes php software freely available from"),
    ("postgresql", "written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("psf-2.0", "psf", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("sspl-1.0", "service source code", "you must make the service source code available via network download to everyone at no charge"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "permission is hereby", "permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("vim", "vim", "there are no restrictions on distributing unmodified copies of vim except that they must include this license text"),
    ("wtfpl", "you just do what", "you just do what the fuck you want to"),
    ("x11", "x consortium", "the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("zlib", "altered source", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
)
GRANT = "(?:licensed|released|distributed|published|available|provided|used) (?:only )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"


def signature_rules() -> list[Rule]:
    """Every rule in order: identifier tags, grants and licence texts, plain names, then the
    base phrases."""
    tags = [Rule(name, 0, "spdx", "spdx licen[cs]e identifier " + name.replace("-", " ").replace(".", " ")) for name in dict.fromkeys(x[0] for x in LICENSES)]
    grants = [Rule(name, 1, keyword, GRANT + pattern) for name, keyword, pattern in LICENSES]
    wordings = [Rule(name, 1, keyword, pattern) for name, keyword, pattern in WORDINGS]
    names = [Rule(name, 2, keyword, pattern) for name, keyword, pattern in LICENSES]
    return [*tags, *grants, *wordings, *names, *BASE_PHRASES]


# How sure a statement is, by tier.
TIER_SCORES = (1.0, 0.9, 0.6, 0.5)
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MARK = "\x01"
STATEMENTS = "array<struct<first:int,last:int,label:string,tier:int,base:boolean>>"


def _spans(text: Column, rule: Column) -> Column:
    """Where a rule matches ``text``: first and last word of every match."""
    ahead = F.concat(F.lit("(?= ("), rule["pattern"], F.lit(") )"))
    marked = F.split(F.regexp_replace(text, ahead, F.lit(MARK)), " ")
    starts = F.filter(F.transform(marked, lambda word, i: F.when(word.endswith(MARK), i)), lambda i: i.isNotNull())
    lengths = F.transform(F.regexp_extract_all(text, ahead, F.lit(1)), lambda found: F.size(F.split(found, " ")))
    return F.zip_with(
        starts,
        lengths,
        lambda start, length: F.struct(
            start.alias("first"), (-start - length + 1).alias("minus_last"), rule["tier"].alias("tier"), rule["place"].alias("place"), rule["label"].alias("label"), rule["base"].alias("base")
        ),
    )


def _standing(found: Column) -> Column:
    """Drops a detection whose words lie within those of another of the same or an
    earlier tier. Sorted by first word, longest first, whatever covers a detection comes
    before it, so one pass with the furthest word reached per tier decides."""
    tiers = range(len(TIER_SCORES))

    def add(state: Column, x: Column) -> Column:
        last = -x["minus_last"]
        covered = F.element_at(state["reach"], x["tier"] + 1) >= last
        reach = F.array(*(F.when(x["tier"] <= t, F.greatest(state["reach"][t], last)).otherwise(state["reach"][t]) for t in tiers))
        kept = F.when(covered & ~x["base"], state["kept"]).otherwise(F.concat(state["kept"], F.array(x)))
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    start = F.struct(F.array(*(F.lit(-1) for _ in tiers)).alias("reach"), F.slice(found, 1, 0).alias("kept"))
    return F.aggregate(F.array_sort(found), start, add, lambda state: state["kept"])


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence statements in every whole text.

    Texts have A-Z lower-cased and are read as words of letters, digits and everything
    outside ASCII. Returns per row ``doc_id, n_words`` and ``statements``, an array of
    ``first, last`` (words from 0), ``label, tier, base``, in order. A statement inside
    another of the same or an earlier tier is left out unless its rule is a base rule.
    NULL and empty texts have no words and no statements. Other columns are not read.

    A text is searched only with the rules whose keyword its words hold.
    """
    rules = signature_rules() if rules is None else rules
    by_keyword: dict[str, list[Column]] = {}
    for i, r in enumerate(rules):
        rule = F.struct(F.lit(r.label).alias("label"), F.lit(r.tier).alias("tier"), F.lit(i).alias("place"), F.lit(r.pattern).alias("pattern"), F.lit(r.base).alias("base"))
        by_keyword.setdefault(r.keyword, []).append(rule)
    table = F.array(*(F.struct(F.lit(keyword).alias("keyword"), F.array(*own).alias("rules")) for keyword, own in by_keyword.items()))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = F.concat(F.lit(" "), F.regexp_replace(F.translate("text", upper, upper.lower()), NOT_WORD, " "), F.lit(" "))
    read = texts.select("doc_id", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"), F.regexp_replace(words, " +", " ").alias("words"))
    held = F.flatten(F.transform(F.filter(table, lambda group: F.contains(F.col("words"), group["keyword"])), lambda group: group["rules"]))
    found = read.withColumn("found", F.flatten(F.transform(held, lambda rule: _spans(F.col("words"), rule))))
    standing = found.select("doc_id", "n_words", F.when(F.size("found") > 0, _standing(F.col("found"))).alias("kept"))
    shown = F.transform(
        "kept", lambda x: F.struct(x["first"].alias("first"), (-x["minus_last"]).alias("last"), x["label"].alias("label"), x["tier"].alias("tier"), x["base"].alias("base"))
    )
    return standing.select("doc_id", "n_words", F.coalesce(shown, F.expr(f"CAST(array() AS {STATEMENTS})")).alias("statements"))


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """One flat row per scanned text: how often and where base phrases stand, the labels
    found, and the score of the surest statement (0 without any)."""
    base = F.filter("statements", lambda x: x["base"])
    label = lambda column: F.array_join(F.array_sort(F.array_distinct(F.transform(column, lambda x: x["label"]))), ",")
    scores = F.array(*map(F.lit, TIER_SCORES))
    return scanned.withColumn("_base", base).select(
        "doc_id",
        "n_words",
        F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.transform("_base", lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("_base", lambda x: x["first"])).cast("long").alias("last_word"),
        label("_base").alias("base_labels"),
        label("statements").alias("labels"),
        F.coalesce(F.array_max(F.transform("statements", lambda x: F.element_at(scores, x["tier"] + 1))), F.lit(0.0)).alias("score"),
    )


def run_scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents, one summary row each."""
    return summarize_licenses(scan_licenses(read_table(spark, root, "documents")))

"""License notices in texts, by ordered signature rules.

A signature is a license name in a wording (an identifier line, a grant, or a
mention), or a passage of a license's own text or standard header.  Every name
and passage begins with fixed words, its keyword.  A signature is
tried only on texts with its keyword, and texts without any are skipped.  Where detections overlap, one
that lies inside another of higher priority, or inside a longer one of the same
priority, is dropped.

Everything is built from column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.spans import let, match_spans, walk

#: Label and name of each license; names are patterns over lower-case words with single spaces.
#: Alternatives that begin differently have their own lines, so each has its own keyword.
LICENSES = (
    ("0bsd", "bsd zero clause"),
    ("0bsd", "0bsd"),
    ("afl-3", "academic free license(?: version | ?v ?| )3"),
    ("agpl-3", "gnu affero general public license(?: version | ?v ?| ?)3"),
    ("agpl-3", "(?:gnu )?agpl(?: version | ?v ?| ?)3"),
    ("apache-1.1", "apache(?: software)? license(?: version | ?v ?| )1 1"),
    ("apache-2", "apache(?: software)?(?: license)?(?: version | ?v ?| )2(?: 0)?"),
    ("apsl-2", "apple public source license(?: version | ?v ?| )2"),
    ("artistic-1", "artistic license(?: version | ?v ?| )1"),
    ("artistic-2", "artistic license(?: version | ?v ?| )2"),
    ("bsd-2-clause", "simplified bsd"),
    ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-2-clause", "2 clause bsd"),
    ("bsd-2-clause", "freebsd"),
    ("bsd-3-clause", "new bsd"),
    ("bsd-3-clause", "modified bsd"),
    ("bsd-3-clause", "bsd 3 clause"),
    ("bsd-3-clause", "3 clause bsd"),
    ("bsd-4-clause", "original bsd"),
    ("bsd-4-clause", "bsd 4 clause"),
    ("bsd-4-clause", "4 clause bsd"),
    ("bsl-1", "boost software license(?: version | ?v ?| )1"),
    ("busl-1.1", "business source license(?: version | ?v ?| )1 1"),
    ("cc-by", "creative commons attribution(?! non| no | share)"),
    ("cc-by", "cc by(?! nc| nd| sa)(?: [1-4] [0-9])?"),
    ("cc-by-nc", "creative commons attribution non ?commercial(?! no | share)"),
    ("cc-by-nc", "cc by nc(?! nd| sa)(?: [1-4] [0-9])?"),
    ("cc-by-nc-nd", "cc by nc nd(?: [1-4] [0-9])?"),
    ("cc-by-nc-sa", "cc by nc sa(?: [1-4] [0-9])?"),
    ("cc-by-nd", "cc by nd(?: [1-4] [0-9])?"),
    ("cc-by-sa", "creative commons attribution share ?alike"),
    ("cc-by-sa", "cc by sa(?: [1-4] [0-9])?"),
    ("cc0", "cc0(?: 1 0)?"),
    ("cc0", "creative commons zero"),
    ("cddl-1", "cddl(?: version | ?v ?| )1"),
    ("cddl-1", "common development and distribution license"),
    ("cecill-2", "cecill(?: version | ?v ?| )2"),
    ("cpl-1", "common public license(?: version | ?v ?| )1"),
    ("ecl-2", "educational community license(?: version | ?v ?| )2"),
    ("epl-1", "eclipse public license(?: version | ?v ?| )1"),
    ("epl-2", "eclipse public license(?: version | ?v ?| )2"),
    ("eupl-1.2", "eupl(?: version | ?v ?| )1 2"),
    ("eupl-1.2", "european union public licen[cs]e(?: version | ?v ?| )1 2"),
    ("gfdl", "gnu free documentation license"),
    ("gpl-2", "gnu general public license(?: version | ?v ?| ?)2"),
    ("gpl-2", "(?:gnu )?gpl(?: version | ?v ?| ?)2"),
    ("gpl-3", "gnu general public license(?: version | ?v ?| ?)3"),
    ("gpl-3", "(?:gnu )?gpl(?: version | ?v ?| ?)3"),
    ("isc", "isc"),
    ("lgpl-2.1", "gnu lesser general public license(?: version | ?v ?| ?)2 1"),
    ("lgpl-2.1", "(?:gnu )?lgpl(?: version | ?v ?| ?)2 1"),
    ("lgpl-3", "gnu lesser general public license(?: version | ?v ?| ?)3"),
    ("lgpl-3", "(?:gnu )?lgpl(?: version | ?v ?| ?)3"),
    ("lppl", "latex project public license"),
    ("mit", "mit"),
    ("mit", "expat"),
    ("mpl-1.1", "mozilla public license(?: version | ?v ?| )1 1"),
    ("mpl-2", "mozilla public license(?: version | ?v ?| )2"),
    ("mpl-2", "mpl(?: version | ?v ?| )2"),
    ("ms-pl", "microsoft public license"),
    ("ncsa", "university of illinois ncsa open source license"),
    ("odbl-1", "open database license"),
    ("ofl-1.1", "sil open font license(?: version | ?v ?| )1 1"),
    ("openrail", "(?:creativeml )?openrail(?: m)?"),
    ("openssl", "openssl"),
    ("osl-3", "open software license(?: version | ?v ?| )3"),
    ("php-3", "php license(?: version | ?v ?| )3"),
    ("postgresql", "postgresql"),
    ("psf-2", "python software foundation license(?: version | ?v ?| )2"),
    ("public-domain", "public domain"),
    ("sspl-1", "server side public license(?: version | ?v ?| )1"),
    ("unlicense", "unlicense"),
    ("upl-1", "universal permissive license(?: version | ?v ?| )1"),
    ("wtfpl", "wtfpl"),
    ("zlib", "zlib(?: libpng)?"),
    ("all-rights-reserved", "all rights reserved"),
)
#: Wordings, the strongest first: confidence and pattern around the name.
WORDINGS = (
    (1.0, "spdx license identifier {}"),
    (0.95, "(?:licen[cs]ed|released|distributed|published|available|provided|covered|offered) (?:under|by|with)(?: the)?(?: terms of)?(?: the)? {}(?: licen[cs]e)?"),
    (0.9, "(?:subject|according|pursuant) to(?: the)?(?: terms of)?(?: the)? {}(?: licen[cs]e)?"),
    (0.8, "(?:the )?{} licen[cs]e(?! (?:plate|number|fee|holder)s? )"),
)
#: Label, passage and confidence for the texts and standard headers of licenses.
#: Texts that begin alike differ in length, so the longest passage that fits wins.
HEADER = " as published by the free software foundation (?:either )?version "
PASSAGES = (
    ("mit", "permission is hereby granted free of charge", 0.6),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 0.9),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software", 0.97),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy", 0.97),
    ("bsd-2-clause", "redistribution and use in source and binary forms", 0.9),
    ("bsd-3-clause", "redistribution and use in source and binary forms(?: [^ ]+){20,160}? endorse or promote products", 0.95),
    ("bsd-4-clause", "redistribution and use in source and binary forms(?: [^ ]+){20,160}? must display the following acknowledge?ment(?: [^ ]+){5,80}? endorse or promote products", 0.97),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 0.9),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that", 0.95),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement", 0.95),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", 0.95),
    ("unlicense", "this is free and unencumbered software released into the public domain", 0.97),
    ("wtfpl", "do what the fuck you want to public license", 0.97),
    ("gpl-2", f"gnu general public license{HEADER}2", 0.97),
    ("gpl-3", f"gnu general public license{HEADER}3", 0.97),
    ("agpl-3", f"gnu affero general public license{HEADER}3", 0.97),
    ("lgpl-2.1", f"gnu lesser general public license{HEADER}2 1", 0.97),
    ("lgpl-3", f"gnu lesser general public license{HEADER}3", 0.97),
)
#: Names with the word license in them, and a few others, are clear enough to count where they are merely mentioned.
MENTION = 0.5
#: Phrases that always count.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _keyword(name: str) -> str:
    """The fixed text that every match of a name holds, from the space before it; an optional first word is left out."""
    name = re.sub(r"^\(\?:[^()]*\)\?", "", name)
    fixed = re.match(r"(?:[a-z0-9 ](?!\?))+", name)[0]
    return f" {fixed} " if fixed == name else f" {fixed.rstrip()}"


def _gate() -> str:
    """Pattern over raw texts that finds any keyword, whatever separates its words."""
    keywords = {_keyword(name) for _, name in LICENSES} | {_keyword(words) for _, words, _ in PASSAGES} | {f" {words} " for words, _ in PHRASES}
    begun = sorted(k for k in keywords if not any(k != other and k.startswith(other) for other in keywords))
    return "(?i)(?<![a-z0-9])(?:" + "|".join(GAP.join(k.split()) + ("(?![a-z0-9])" if k.endswith(" ") else "") for k in begun) + ")"


def signatures() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and confidence of every rule: each name in each wording, and each passage."""
    rules = [(label, _keyword(name), wording.format(name), sure) for label, name in LICENSES for sure, wording in WORDINGS]
    rules += [(label, _keyword(words), words, sure) for label, words, sure in PASSAGES]
    return rules + [(label, _keyword(name), name, MENTION) for label, name in LICENSES if "licen" in name or label.startswith("cc-") or label in ("public-domain", "all-rights-reserved")]


def _found(words: Column) -> Column:
    """Every detection: start, end, label and confidence, over words joined and framed by single spaces."""
    rules = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(f"(?<= ){pattern}(?= )").alias("pattern"), F.lit(sure).alias("sure"))
        for label, keyword, pattern, sure in signatures()
    ])

    def of_rule(rule: Column) -> Column:
        return F.transform(match_spans(words, rule["pattern"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), rule["label"].alias("label"), rule["sure"].alias("sure")
        ))

    return F.flatten(F.transform(F.filter(rules, lambda rule: F.contains(words, rule["keyword"])), of_rule))


def _uncovered(found: Column) -> Column:
    """Detections by start that no stronger (or equally strong but longer) one contains.

    One sweep: of the detections that began so far, the farthest end for each
    confidence tells whether any of them contains the next one.
    """
    levels = sorted({sure for _, _, _, sure in signatures()})
    ordered = F.sort_array(F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), (-s["sure"]).alias("doubt"), s["label"].alias("label")
    )))
    kept = "array<struct<start:int,end:int,label:string,sure:double>>"
    nothing = F.array(*[F.struct(F.lit(sure).alias("sure"), F.lit(-1).alias("end"), F.lit(0).alias("back")) for sure in levels])

    def step(reach: Column, s: Column) -> tuple[Column, Column]:
        start, end, sure = s["start"], -s["back"], -s["doubt"]

        def covers(wide: Column) -> Column:
            longer = (wide["end"] > end) | (wide["end"] == end) & (-wide["back"] < start)
            return (wide["sure"] > sure) & (wide["end"] >= end) | (wide["sure"] == sure) & longer

        def farther(wide: Column) -> Column:
            own = F.struct(wide["sure"].alias("sure"), end.alias("end"), (-start).alias("back"))
            return F.when(wide["sure"] == sure, F.greatest(wide, own)).otherwise(wide)

        notice = F.struct(start.alias("start"), end.alias("end"), s["label"].alias("label"), sure.alias("sure"))
        return F.transform(reach, farther), F.when(F.exists(reach, covers), F.array().cast(kept)).otherwise(F.array(notice))

    return walk(ordered, nothing, step, kept)


def _phrase_places(line: Column) -> Column:
    """Word and label of every fixed phrase; the spaces before a phrase count its words."""
    phrase = F.lit(f"(?<= )(?:{'|'.join(words for words, _ in PHRASES)})(?= )")
    labels = F.create_map(*[F.lit(x) for pair in PHRASES for x in pair])
    steps = F.zip_with(F.regexp_extract_all(line, phrase, F.lit(0)), F.split(line, phrase, -1), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def spaces(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))

    def step(before: Column, s: Column) -> tuple[Column, Column]:
        at = before + spaces(s["gap"])
        place = F.struct((at - 1).cast("long").alias("word"), labels[s["value"]].alias("label"))
        return at + spaces(s["value"]), F.array(place)

    return walk(F.filter(steps, lambda s: s["value"].isNotNull()), F.lit(0), step, "array<struct<word:long,label:string>>")


def license_notices(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``phrases`` (word, label), and ``notices`` (start, end, label, sure) for every whole text.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with
    A-Z lower-cased.  NULL texts count as empty.  Existing columns of these
    names are replaced.
    """
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0))
    framed = F.concat(F.lit(" "), F.translate(F.array_join("_words", " "), UPPER, LOWER), F.lit(" "))

    def look(line: Column) -> Column:
        return F.struct(_phrase_places(line).alias("phrases"), let(_found(line), _uncovered).alias("notices"))

    empty = "struct<phrases:array<struct<word:long,label:string>>,notices:array<struct<start:int,end:int,label:string,sure:double>>>"
    none = F.struct(F.array().alias("phrases"), F.array().alias("notices")).cast(empty)
    seen = docs.withColumn("_words", words).withColumn("n_words", F.size("_words").cast("long"))
    seen = seen.withColumn("_seen", F.when(F.col("text").rlike(_gate()), let(framed, look).cast(empty)).otherwise(none))
    return seen.withColumn("phrases", F.col("_seen.phrases")).withColumn("notices", F.col("_seen.notices")).drop("_words", "_seen")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, and where the fixed phrases stand."""
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    places, known = F.transform("phrases", lambda p: p["word"]), F.transform("phrases", lambda p: p["label"])
    noticed = F.transform("notices", lambda n: n["label"])
    sure = F.array_max(F.concat(F.array(F.lit(0.0)), F.transform("notices", lambda n: n["sure"])))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(known)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(known, noticed))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(sure).alias("score"),
    )

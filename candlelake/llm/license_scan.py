"""License notices in texts, by ordered signature rules.

A text is reduced to its lower-case words (letters and digits).  Hundreds of regular
expressions are tried only where their keyword occurs: identifiers in SPDX tags and
behind words that announce a license, names in several turns of phrase, short names,
addresses, and typical sentences of the license texts.  A detection inside a longer or more certain one is
dropped, so "Apache License, Version 2.0" is not reported as some Apache license
as well.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import match_spans
from .text import documents_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword and name of each license, as words.
LICENSES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license (?:v|version )?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?license (?:v|version )?2(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license (?:v|version )?2(?: 0)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause)(?: license)?"),
    ("bsl-1.0", "boost", r"boost software license(?: (?:v|version )?1 0)?"),
    ("cc-by-3.0", "by", r"(?:cc by|creative commons attribution) 3 0"),
    ("cc-by-4.0", "by", r"(?:cc by|creative commons attribution) 4 0"),
    ("cc-by-nc", "nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "noderivatives", r"creative commons attribution noncommercial noderivatives(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "sharealike", r"creative commons attribution noncommercial sharealike(?: [1-4] [05])?"),
    ("cc-by-nd", "noderivatives", r"creative commons attribution noderivatives(?: [1-4] [05])?"),
    ("cc-by-nd", "nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike(?: [1-4] [05])?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "cddl", r"(?:common development and distribution license|cddl)(?: 1 0)?"),
    ("ecl-2.0", "educational", r"educational community license(?: (?:v|version )?2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: v| version)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: v(?:ersion)? ?2(?: 0)?)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?: (?:v|version )?1 [12])?"),
    ("gpl-2.0", "gnu", r"gnu (?:general public license|gpl) (?:v|version )?2(?: 0)?"),
    ("gpl-3.0", "gnu", r"gnu (?:general public license|gpl) (?:v|version )?3(?: 0)?"),
    ("isc", "isc", r"isc license"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license (?:v|version )?2(?: 1)?"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public license (?:v|version )?3(?: 0)?"),
    ("mit", "mit", r"(?:the )?mit license"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:v ?|version )?1(?: [01])?"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: (?:v ?|version )?2(?: 0)?)?"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: (?:v|version )?1 0)?"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: (?:v|version )?1 1)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf-2.0", "python", r"python software foundation license(?: (?:v|version )?2)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: (?:v|version )?2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
]

# Label, keyword and SPDX identifier of each license, as words.
IDENTIFIERS = [
    ("0bsd", "0bsd", r"0bsd"),
    ("agpl-3.0", "agpl", r"agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache 1 1"),
    ("apache-2.0", "apache", r"apache 2 0"),
    ("artistic-2.0", "artistic", r"artistic 2 0"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause(?: patent| views)?"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause(?: clear)?"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause"),
    ("bsl-1.0", "bsl", r"bsl 1 0"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-nc", "nc", r"cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "nd", r"cc by nd [1-4] [05]"),
    ("cc-by-sa", "sa", r"cc by sa [1-4] [05]"),
    ("cc0-1.0", "cc0", r"cc0 1 0"),
    ("cddl-1.0", "cddl", r"cddl 1 0"),
    ("ecl-2.0", "ecl", r"ecl 2 0"),
    ("epl-1.0", "epl", r"epl 1 0"),
    ("epl-2.0", "epl", r"epl 2 0"),
    ("eupl-1.2", "eupl", r"eupl 1 2"),
    ("gpl-2.0", "gpl", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl 3 0(?: only| or later)?"),
    ("isc", "isc", r"isc"),
    ("lgpl-2.1", "lgpl", r"lgpl 2 [01](?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"lgpl 3 0(?: only| or later)?"),
    ("mit", "mit", r"mit"),
    ("mpl-1.1", "mpl", r"mpl 1 1"),
    ("mpl-2.0", "mpl", r"mpl 2 0"),
    ("odbl-1.0", "odbl", r"odbl 1 0"),
    ("ofl-1.1", "ofl", r"ofl 1 1"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2.0", "psf", r"psf 2 0"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib"),
]
# What stands before an identifier, with the confidence.  A tag may list several ones.
ANNOUNCED = [
    (r"(?<= spdx license identifier(?: [a-z0-9 ]{1,60} (?:or|and))?) {}", 1.0),
    (r"(?<= (?:licen[cs]e|(?:licensed|released|published|available|distributed) under)(?: the)?) {}", 0.8),
    (r" {} licen[cs]ed?", 0.7),
]

# Names that mean a license wherever they stand.
SHORT_NAMES = [
    ("agpl-3.0", "agplv3", r"agplv3"),
    ("agpl-3.0", "agpl", r"agpl (?:v ?)?3(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2 0"),
    ("apache-2.0", "asl", r"asl 2 0"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause)(?: license)?"),
    ("gpl-2.0", "gplv2", r"gplv2"),
    ("gpl-2.0", "gpl", r"gpl (?:v ?|version )?2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"gplv3"),
    ("gpl-3.0", "gpl", r"gpl (?:v ?|version )?3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", r"lgplv2(?: 1)?"),
    ("lgpl-2.1", "lgpl", r"lgpl (?:v ?|version )?2(?: [01])?"),
    ("lgpl-3.0", "lgplv3", r"lgplv3"),
    ("lgpl-3.0", "lgpl", r"lgpl (?:v ?|version )?3(?: 0)?"),
    ("mpl-1.1", "mpl", r"mpl 1 1"),
    ("mpl-2.0", "mplv2", r"mplv2(?: 0)?"),
    ("mpl-2.0", "mpl", r"mpl 2 0"),
    ("epl-2.0", "epl", r"epl 2 0"),
    ("eupl-1.2", "eupl", r"eupl(?: v)? 1 2"),
    ("odbl-1.0", "odbl", r"odbl"),
]

# Addresses of license texts.
ADDRESSES = [
    ("apache-2.0", "apache org", r"apache org licenses license 2 0"),
    ("mit", "opensource org", r"opensource org licen[cs]es? mit"),
    ("bsd-2-clause", "opensource org", r"opensource org licen[cs]es? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", r"opensource org licen[cs]es? bsd 3 clause"),
    ("isc", "opensource org", r"opensource org licen[cs]es? isc"),
    ("gpl-2.0", "gnu org", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", r"gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", r"gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu org", r"gnu org licenses agpl 3 0"),
    ("mpl-2.0", "mozilla org", r"mozilla org mpl 2 0"),
    ("cc-by-3.0", "creativecommons org", r"creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "creativecommons org", r"creativecommons org licenses by 4 0"),
    ("cc-by-sa", "creativecommons org", r"creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nd", "creativecommons org", r"creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-nc", "creativecommons org", r"creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons org", r"creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons org", r"creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc0-1.0", "creativecommons org", r"creativecommons org publicdomain zero 1 0"),
]

_PUBLISHED = r"as published by the free software foundation (?:either )?version"
_ENDORSE = r"(?: [^ ]++){1,40}? endorse or promote products derived from"
# Sentences of the license texts and of the notices they recommend.
SENTENCES = [
    ("0bsd", "hereby granted", r"with or without fee is hereby granted the software is provided as is"),
    ("agpl-3.0", "copyleft license", r"gnu affero general public license is a free copyleft license"),
    ("agpl-3.0", "free software foundation", rf"gnu affero general public license {_PUBLISHED} 3"),
    ("apache-1.1", "apache software foundation", r"includes software developed by the apache software foundation"),
    ("apache-2.0", "each contributor hereby", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge"),
    ("artistic-2.0", "free software package", r"terms under which a given free software package may be copied modified distributed"),
    ("bsd", "binary forms", r"redistribution and use in source and binary forms"),
    ("bsd-2-clause", "with the distribution", r"materials provided with the distribution this software is provided by"),
    ("bsd-4-clause", "advertising materials", rf"all advertising materials mentioning features or use of this software(?: [^ ]++){{1,60}}? neither the name{_ENDORSE}"),
    ("bsd-3-clause", "endorse or promote", rf"neither the names? of{_ENDORSE}"),
    ("bsd-3-clause", "endorse or promote", r"may not be used to endorse or promote products derived from this software"),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("cc0-1.0", "neighboring rights", r"waived all copyright and related or neighboring rights"),
    ("eupl-1.2", "the eupl", r"european union public licence the eupl applies to the work"),
    ("gpl-2.0", "free software foundation", rf"gnu general public license {_PUBLISHED} 2"),
    ("gpl-2.0", "your freedom", r"licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "copyleft license", r"gnu general public license is a free copyleft license"),
    ("gpl-3.0", "free software foundation", rf"gnu general public license {_PUBLISHED} 3"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("lgpl-2.1", "free software foundation", rf"gnu (?:lesser|library) general public license {_PUBLISHED} 2"),
    ("lgpl-2.1", "designated software", r"applies to some specially designated software"),
    ("lgpl-3.0", "free software foundation", rf"gnu lesser general public license {_PUBLISHED} 3"),
    ("lgpl-3.0", "incorporates the terms", r"gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge(?! to any person (?:or organization|obtaining a copy of the font))"),
    ("mit", "permission notice", r"above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies"),
    ("mpl-2.0", "the mpl", r"if a copy of the mpl was not distributed with this file"),
    ("odbl-1.0", "this database", r"intended to allow users to freely share modify and use this database"),
    ("ofl-1.1", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("postgresql", "written agreement", r"without fee and without a written agreement is hereby granted"),
    ("psf-2.0", "psf hereby", r"psf hereby grants licensee a nonexclusive royalty free"),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do", r"you just do what the fuck you want to"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
    ("zlib", "held liable", r"without any express or implied warranty in no event will the authors? be held liable"),
]

# Turns of phrase around a name, from certain to vague, with their confidence.
PHRASINGS = [
    (r"(?:is|are) licensed under (?:the )?(?:terms of (?:the )?)?{}", 0.95),
    (r"licensed under (?:the )?{}", 0.9),
    (r"(?:released|published|available|distributed) under (?:the )?(?:terms of (?:the )?)?{}", 0.9),
    (r"subject to (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{}", 0.8),
    (r"under the terms of (?:the )?{}", 0.8),
    (r"see (?:the )?{} for", 0.7),
    (r"{}", 0.6),
]
BASE_CONFIDENCE = 0.5


# Words of which every text with a detection holds one, besides the keywords of short names, addresses and sentences.
NOTICES = ["licen[cs]e[ds]?", "unlicense", "cc", "cc0", "wtfpl", "cddl", "(?:released|published|available|distributed) under"]


def signatures() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and confidence of every rule, in order of priority."""
    return [
        *[(label, word, before.replace("{}", name), sure) for before, sure in ANNOUNCED[:1] for label, word, name in IDENTIFIERS],
        *[(label, word, f" {sentence}", 0.95) for label, word, sentence in SENTENCES],
        *[(label, word, f" {address}", 0.9) for label, word, address in ADDRESSES],
        *[(label, word, f" {phrasing.format(f'(?:{name})')}", sure) for phrasing, sure in PHRASINGS for label, word, name in LICENSES],
        *[(label, word, around.replace("{}", name), sure) for around, sure in ANNOUNCED[1:] for label, word, name in IDENTIFIERS],
        *[(label, word, f" {name}", 0.6) for label, word, name in SHORT_NAMES],
    ]


def _rules():
    """All signatures as one array; an earlier rule has priority over a later one."""
    rows = [
        (priority, label, f" {keyword} ", f"{pattern}(?= )", confidence)
        for priority, (label, keyword, pattern, confidence) in enumerate(signatures())
    ]
    names = ("priority", "label", "keyword", "pattern", "confidence")
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])


def _spaces(text):
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def scan(docs: DataFrame) -> DataFrame:
    """Word count, base phrases and license labels of every row of ``docs``.

    ``first_word`` and ``last_word`` are where the first and last base phrase
    start, counted in words.  A null text counts as empty.  ``score`` is the
    confidence of the surest detection, 0 without any.
    """
    lowered = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    words = F.trim(F.regexp_replace(lowered, BETWEEN_WORDS, " "))
    # A space stands before and after every word, so phrases match whole words.
    rows = documents_of(docs).select("doc_id", F.concat(F.lit(" "), words, F.lit(" ")).alias("words"))
    telling = dict.fromkeys(word for _, word, _ in SHORT_NAMES + ADDRESSES + SENTENCES)
    gate = F.col("words").rlike(f" (?:{'|'.join([*NOTICES, *telling])}) ")
    base = f" ({'|'.join(BASE_PHRASES)})(?= )"
    rows = rows.select(
        "doc_id",
        F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.when(gate, F.col("words")).otherwise("").alias("words"),
    )

    def detections(rule):
        found = match_spans(F.col("words"), rule["pattern"])
        return F.transform(
            found,
            lambda span: F.struct(span["start"], span["end"], rule["priority"], rule["label"], rule["confidence"]),
        )

    likely = F.filter(_rules(), lambda rule: F.contains(F.col("words"), rule["keyword"]))
    rows = rows.select(
        "doc_id",
        "n_words",
        F.regexp_extract_all("words", F.lit(base), F.lit(1)).alias("phrases"),
        F.split("words", base, -1).alias("gaps"),
        F.when(F.col("words") != "", F.flatten(F.transform(likely, detections)))
        .otherwise(F.array())
        .alias("hits"),
    )

    # Sorted like this, a detection lies within a longer or an equal one of higher
    # priority exactly if an earlier one ends no sooner.
    ordered = F.sort_array(
        F.transform(
            "hits", lambda h: F.struct(h["start"], (-h["end"]).alias("back"), h["priority"], h["label"], h["confidence"])
        )
    )
    nothing = F.struct(
        F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence")
    )

    def keep(so_far, hit):
        kept = F.struct(
            (-hit["back"]).alias("end"),
            F.array_union(so_far["labels"], F.array(hit["label"])).alias("labels"),
            F.greatest(so_far["confidence"], hit["confidence"]).alias("confidence"),
        )
        return F.when(-hit["back"] > so_far["end"], kept).otherwise(so_far)

    labels = F.create_map(*[F.lit(x) for pair in BASE_PHRASES.items() for x in pair])
    rows = rows.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        "phrases",
        "gaps",
        F.array_distinct(F.transform("phrases", lambda phrase: labels[phrase])).alias("base_labels"),
        F.aggregate(ordered, nothing, keep).alias("kept"),
    )
    last_gap, last_phrase = F.element_at("gaps", -1), F.try_element_at("phrases", F.lit(-1))
    last_word = F.col("n_words") - (_spaces(last_gap) - 1) - (_spaces(last_phrase) + 1)
    every = F.array_union("base_labels", "kept.labels")
    return rows.select(
        "doc_id",
        "n_words",
        "n_base",
        F.when(F.col("n_base") > 0, _spaces(F.col("gaps")[0])).cast("long").alias("first_word"),
        F.when(F.col("n_base") > 0, last_word).cast("long").alias("last_word"),
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.greatest("kept.confidence", F.when(F.col("n_base") > 0, BASE_CONFIDENCE).otherwise(0.0))
        .cast("double")
        .alias("score"),
    )

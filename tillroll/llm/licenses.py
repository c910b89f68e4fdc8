"""License mentions in texts, through ordered signature rules.

A rule is a pattern over words with a label, a score and a priority. Rules
are tried only where a text holds every word of a rule's keywords, so most texts
cost a few substring searches. Detections are then resolved in priority
order: one that lies inside a detection already accepted is suppressed, which
keeps "GNU Lesser General Public License" from also counting as a GPL.

Words are runs of digits, letters and characters beyond ASCII, with A-Z
lower-cased; anything else separates words. Matching works on the whole text
as UTF-8 bytes, in which every byte of a character beyond ASCII is part of a
word.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame

SEPARATOR = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# License names as word patterns, most specific first. Each has its label, a
# keyword that every text naming it holds, and its identifier in SPDX's list.
LICENSES = [
    ("agpl-3", "affero", "agpl 3 0", r"gnu affero general public license( version 3| v3)?"),
    ("agpl-3", "agpl", "agpl 3 0", r"agpl( ?v?3( 0)?)?"),
    ("lgpl-2.1", "lesser", "lgpl 2 1", r"gnu lesser general public license( version 2 1| v2 1)"),
    ("lgpl-3", "lesser", "lgpl 3 0", r"gnu lesser general public license( version 3| v3)"),
    ("lgpl", "lesser", "lgpl", r"gnu lesser general public license"),
    ("lgpl-2", "library", "lgpl 2 0", r"gnu library general public license( version 2| v2)?"),
    ("lgpl", "lgpl", "lgpl", r"lgpl( ?v?(2|2 1|3)( 0)?)?"),
    ("gfdl-1.3", "free documentation", "gfdl 1 3", r"gnu free documentation license version 1 3"),
    ("gfdl", "free documentation", "gfdl", r"gnu free documentation license"),
    ("gpl-3", "general public", "gpl 3 0", r"(gnu )?general public license( version 3| v3)"),
    ("gpl-2", "general public", "gpl 2 0", r"(gnu )?general public license( version 2| v2)"),
    ("gpl", "general public", "gpl", r"(gnu )?general public license"),
    ("gpl-3", "gpl", "gpl 3 0 only", r"(gnu )?gpl ?(v|version )?3( 0)?"),
    ("gpl-2", "gpl", "gpl 2 0 only", r"(gnu )?gpl ?(v|version )?2( 0)?"),
    ("gpl", "gpl", "gpl 1 0", r"(gnu )?gpl"),
    ("apache-2", "apache", "apache 2 0", r"apache( software)?( license)?( version| v)? ?2( 0)?( license)?"),
    ("apache-1.1", "apache", "apache 1 1", r"apache( software)? license( version)? 1 1"),
    ("apache", "apache", "apache 1 0", r"apache( software)? license"),
    ("bsd-4-clause", "bsd", "bsd 4 clause", r"(original|old|4 clause|four clause) bsd( license)?|bsd 4 clause( license)?"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", r"(new|revised|modified|3 clause|three clause) bsd( license)?|bsd 3 clause( license)?"),
    ("bsd-2-clause", "bsd", "bsd 2 clause", r"(simplified|freebsd|2 clause|two clause) bsd( license)?|bsd 2 clause( license)?"),
    ("0bsd", "0bsd", "0bsd", r"0bsd|zero clause bsd( license)?"),
    ("bsd", "bsd", "bsd", r"bsd( style)? license"),
    ("mit-0", "mit", "mit 0", r"mit (0|no attribution)( license)?"),
    ("mit", "mit", "mit", r"mit( x11| expat)?( open source)? license"),
    ("mit", "expat", "expat", r"expat license"),
    ("x11", "x11", "x11", r"x11 license"),
    ("isc", "isc", "isc", r"isc license"),
    ("mpl-2", "mozilla", "mpl 2 0", r"mozilla public license( version| v)? 2( 0)?"),
    ("mpl-1.1", "mozilla", "mpl 1 1", r"mozilla public license( version| v)? 1 1"),
    ("mpl", "mozilla", "mpl", r"mozilla public license"),
    ("mpl-2", "mpl", "mpl 2 0 only", r"mpl ?v?2( 0)?"),
    ("epl-2", "eclipse", "epl 2 0", r"eclipse public license( version| v)? 2( 0)?"),
    ("epl-1", "eclipse", "epl 1 0", r"eclipse public license( version| v)? 1( 0)?"),
    ("epl", "eclipse", "epl", r"eclipse public license"),
    ("edl-1", "eclipse", "edl 1 0", r"eclipse distribution license"),
    ("cddl-1.1", "cddl", "cddl 1 1", r"cddl 1 1"),
    ("cddl", "common development", "cddl 1 0", r"common development and distribution license"),
    ("cpl-1", "common public", "cpl 1 0", r"common public license( version)?( 1 0)?"),
    ("eupl-1.2", "european union", "eupl 1 2", r"european union public licen[cs]e( version| v)?( 1 2)?"),
    ("artistic-2", "artistic", "artistic 2 0", r"artistic license( version)? 2( 0)?"),
    ("artistic", "artistic", "artistic 1 0", r"(perl )?artistic license"),
    ("bsl-1", "boost", "bsl 1 0", r"boost software license( version)?( 1 0)?"),
    ("busl-1.1", "business source", "busl 1 1", r"business source license( version)?( 1 1)?"),
    ("sspl-1", "server side", "sspl 1 0", r"server side public license"),
    ("elastic-2", "elastic", "elastic 2 0", r"elastic license( version| v)?( 2( 0)?)?"),
    ("zlib", "zlib", "zlib", r"zlib( libpng)? license"),
    ("libpng", "libpng", "libpng", r"libpng license"),
    ("openssl", "openssl", "openssl", r"openssl license"),
    ("curl", "curl", "curl", r"curl license"),
    ("ijg", "jpeg", "ijg", r"independent jpeg group( s)? license"),
    ("psf-2", "python", "psf 2 0", r"python software foundation license( version)?( 2)?"),
    ("python-2", "python", "python 2 0", r"python license( version)?( 2( 0)?)?"),
    ("php-3", "php", "php 3 01", r"php license( version)?( 3( 0| 01)?)?"),
    ("ruby", "ruby", "ruby", r"ruby( s)? license"),
    ("w3c", "w3c", "w3c", r"w3c( software)?( notice and)? license"),
    ("unlicense", "unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl"),
    ("ofl-1.1", "font", "ofl 1 1", r"(sil )?open font license( version)?( 1 1)?"),
    ("ms-pl", "microsoft", "ms pl", r"microsoft public license"),
    ("ms-rl", "microsoft", "ms rl", r"microsoft reciprocal license"),
    ("upl-1", "universal permissive", "upl 1 0", r"universal permissive license"),
    ("ncsa", "ncsa", "ncsa", r"(university of illinois )?ncsa( open source)? license"),
    ("postgresql", "postgresql", "postgresql", r"postgresql license"),
    ("odbl-1", "database", "odbl 1 0", r"open database license"),
    ("odc-by-1", "data commons", "odc by 1 0", r"open data commons attribution license"),
    ("pddl-1", "public domain dedication", "pddl 1 0", r"public domain dedication and license"),
    ("openrail-m", "openrail", "openrail m", r"(bigscience |creativeml )?openrail( m)?( license)?"),
    ("llama-community", "llama", "llama", r"llama( [0-9]+){0,2} community license"),
    ("ogl-3", "open government", "ogl uk 3 0", r"open government licen[cs]e( version| v)?( 3( 0)?)?"),
    ("cc0", "cc0", "cc0 1 0", r"(creative commons )?cc0( 1 0)?( universal)?"),
    ("cc-by-nc-nd", "commercial", "cc by nc nd", r"creative commons attribution non ?commercial no ?deriv(ative)?s"),
    ("cc-by-nc-sa", "commercial", "cc by nc sa", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commercial", "cc by nc", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "deriv", "cc by nd", r"creative commons attribution no ?deriv(ative)?s"),
    ("cc-by-sa", "alike", "cc by sa", r"creative commons attribution share ?alike"),
    ("cc-by", "cc by", "cc by 4 0", r"cc by ([1-4] 0|2 5)"),
    ("cc-by", "creative commons", "cc by", r"creative commons attribution"),
    ("cc-by-nc-nd", "nc", "cc by nc nd 4 0", r"cc by nc nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "nc", "cc by nc sa 4 0", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc", "nc", "cc by nc 4 0", r"cc by nc( [1-4] [05])?"),
    ("cc-by-nd", "nd", "cc by nd 4 0", r"cc by nd( [1-4] [05])?"),
    ("cc-by-sa", "sa", "cc by sa 4 0", r"cc by sa( [1-4] [05])?"),
]

# Sentences that only the license's own text or notice holds.
NOTICES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "any purpose", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,90} may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "compliance", r"you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl-3", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("bsl-1", "boost", r"distributed under the boost software license"),
    ("wtfpl", "what the", r"do what the fuck you want to public license"),
    ("public-domain", "public domain", r"(placed|released|dedicated) (in|into|to) the public domain"),
    ("all-rights-reserved", "all rights", r"all rights reserved"),
    ("mit", "permission notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions"),
    ("bsl-1", "organization", r"to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("apache-2", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("php-3", "php", r"this product includes php( software)? freely available from"),
    ("mpl-2", "mpl", r"if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("agpl-3", "remotely", r"if your software can interact with users remotely through a computer network you should also make sure"),
    ("zlib", "misrepresented", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "compile", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("ofl-1.1", "font", r"neither the font software nor any of its individual components .{1,60} may be sold by itself"),
    ("psf-2", "licensee", r"psf is making python( [0-9]+){0,3} available to licensee on an as is basis"),
    ("ncsa", "deal", r"to deal with the software without restriction"),
    ("hpnd", "documentation", r"permission to use copy modify( and)? distribute( and sell)? this software and its documentation for any purpose"),
    ("elastic-2", "managed", r"you may not provide the software to third parties as a hosted or managed service"),
    ("busl-1.1", "production", r"make non production use of the licensed work"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("beerware", "beer", r"if we meet some ?day and you think this stuff is worth it you can buy me a beer"),
]

GRANT = r"(licen[sc]ed|released|distributed|published|available|provided|covered|offered|under) (by|under)?( ?the terms of)?( ?the)? ?"

# Phrases counted in every text, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Rule:
    label: str
    score: float
    keywords: tuple[bytes, ...]
    pattern: re.Pattern


def over_words(pattern: str) -> re.Pattern:
    """A pattern whose blanks stand for any separators and whose ends are word ends."""
    spaced = pattern.encode().replace(b" ?", b"(?:%s*)" % SEPARATOR).replace(b" ", b"(?:%s+)" % SEPARATOR)
    return re.compile(rb"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])(?:%s)(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])" % spaced, re.DOTALL)


def signature_rules() -> list[Rule]:
    """All rules in priority order: identifiers, license texts, grants, links and bare names."""
    forms = [
        (1.0, "spdx", lambda spdx, name: rf"spdx license identifier {spdx}( only| or later)?"),
        (0.95, None, None),
        (0.9, "under", lambda spdx, name: rf"{GRANT}({name})"),
        (0.85, "http", lambda spdx, name: rf"https? (www )?(opensource org|spdx org|choosealicense com) licenses? {spdx}( 0)?( html)?"),
        (0.7, "", lambda spdx, name: name),
    ]
    rules = []
    for score, gate, form in forms:
        if form is None:
            rules += [Rule(label, score, single_words(keyword), over_words(text)) for label, keyword, text in NOTICES]
            continue
        for label, word, spdx, name in LICENSES:
            # Identifiers need not hold the keyword of the long name.
            keywords = (gate,) if gate in ("spdx", "http") else (gate, word)
            rules.append(Rule(label, score, single_words(*keywords), over_words(form(spdx, name))))
    return rules


def single_words(*keywords: str) -> tuple[bytes, ...]:
    """The words of ``keywords``; any separators may stand between them in a text."""
    return tuple(word.encode() for keyword in keywords for word in keyword.split())


def phrase_pattern(phrase: str) -> re.Pattern:
    """Finds every place where the words of ``phrase`` stand one after the other, overlaps included."""
    return re.compile(rb"(?=%s)" % over_words(re.escape(phrase).replace("\\ ", " ")).pattern)


def detect(text: bytes, rules: list[Rule]) -> list[tuple[int, int, str, float]]:
    """Accepted detections in lower-cased ``text``: start, end, label and score, by place."""
    held: dict[bytes, bool] = {}

    def holds(keyword: bytes) -> bool:
        if keyword not in held:
            held[keyword] = keyword in text
        return held[keyword]

    # Accepted detections by start, and how far those up to each of them reach.
    accepted: list[tuple[int, int, str, float]] = []
    starts: list[int] = []
    reach: list[int] = []
    for rule in rules:
        if all(map(holds, rule.keywords)):
            new = []
            for found in rule.pattern.finditer(text):
                before = bisect_right(starts, found.start())
                if not before or reach[before - 1] < found.end():
                    new.append((*found.span(), rule.label, rule.score))
            if new:
                accepted = sorted(accepted + new)
                starts = [start for start, _, _, _ in accepted]
                reach = list(accumulate((end for _, end, _, _ in accepted), max))
    return accepted


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per document: its word count, phrase places and resolved license detections.

    ``phrase_words`` holds the index of the first word of every place of a
    phrase, ``phrase_labels`` the labels of the phrases found, and
    ``detections`` the accepted detections as structs of ``first_word``,
    ``label`` and ``score``. A missing or empty text has no words and no
    detections; repeated rows give repeated results.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = signature_rules()
        patterns = [(phrase.encode().split(), phrase_pattern(phrase), label) for phrase, label in phrases.items()]

        def row(text: str | None) -> tuple:
            lowered = (text or "").encode().lower()
            places, labels = [], set()
            for words, pattern, label in patterns:
                if all(word in lowered for word in words):
                    found = [match.start() for match in pattern.finditer(lowered)]
                    places += found
                    labels |= {label} if found else set()
            detections = detect(lowered, rules)
            if not places and not detections:
                return len(WORD.findall(lowered)), [], [], []
            words = [word.start() for word in WORD.finditer(lowered)]
            return (
                len(words),
                [bisect_left(words, at) for at in sorted(places)],
                sorted(labels),
                [{"first_word": bisect_left(words, a), "label": label, "score": s} for a, _, label, s in detections],
            )

        for batch in batches:
            rows = [row(text) for text in batch["text"]]
            found = pd.DataFrame(rows, columns=["n_words", "phrase_words", "phrase_labels", "detections"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        scan,
        f"doc_id {doc_id}, n_words bigint, phrase_words array<bigint>, phrase_labels array<string>, "
        "detections array<struct<first_word: bigint, label: string, score: double>>",
    )

import random
import re
import time

from tests.llm.support import ODD_TEXTS, documents
from tillroll.llm.licenses import PHRASES, detect, scan_licenses, signature_rules


def labels(text):
    return [label for _, _, label, _ in detect(text.encode().lower(), signature_rules())]


def test_there_are_hundreds_of_rules():
    assert len(signature_rules()) > 300


def test_the_more_specific_rule_wins():
    assert labels("Licensed under the GNU Lesser General Public License v2.1.") == ["lgpl-2.1"]
    assert labels("under the terms of the GNU General Public License, version 3") == ["gpl-3"]
    assert labels("SPDX-License-Identifier: Apache-2.0") == ["apache-2"]
    assert labels("# SPDX-License-Identifier: GPL-2.0-only") == ["gpl-2"]
    assert labels("Code: MIT License. Text: CC BY-SA 4.0.") == ["mit", "cc-by-sa"]
    assert labels("see https://opensource.org/licenses/MIT") == ["mit"]


def test_notices_are_found_wherever_they_are_wrapped():
    notices = {
        "GNU General Public License version 3": "gpl-3",
        "GNU Free Documentation License": "gfdl",
        "Creative Commons Attribution": "cc-by",
        "Common Development and Distribution License": "cddl",
        "Common Public License": "cpl-1",
        "European Union Public Licence": "eupl-1.2",
        "Business Source License": "busl-1.1",
        "Server Side Public License": "sspl-1",
        "Universal Permissive License": "upl-1",
        "Open Data Commons Attribution License": "odc-by-1",
        "Public Domain Dedication and License": "pddl-1",
        "Open Government Licence": "ogl-3",
        "released into the public domain": "public-domain",
        "All rights reserved": "all-rights-reserved",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee": "isc",
        "This software is provided 'as is', without any express or implied warranty. In no event will the authors": "zlib",
        "CC BY 4.0": "cc-by",
    }
    for notice, label in notices.items():
        assert labels(notice) == [label]
        for blank in re.finditer(" ", notice):
            assert labels(f"{notice[: blank.start()]}\n * {notice[blank.end() :]}") == [label]
        assert labels(notice.replace(" ", "\n# ")) == [label]


def test_plain_attribution_needs_a_version():
    assert labels("Text: CC-BY-2.5") == labels("SPDX-License-Identifier: CC-BY-4.0") == ["cc-by"]
    assert labels("send it cc by mail") == labels("cc by 3 people") == []


def test_ordinary_words_are_no_licenses():
    for text in ("Er kam mit dem Boot.", "an elastic apache boost", "the public domain name", "permit licenses", "gplx xgpl"):
        assert labels(text) == []


def test_phrase_places_match_a_word_by_word_search(spark):
    rng = random.Random(6)
    pieces = ["under", "the", "MIT", "license", "apache", "Version", "2", "cc", "by", "nc", "é", "x"]
    texts = ODD_TEXTS + ["Under THE\n(MIT)-license! cc-by-nc cc by.nc", "under the mit licenseé", "apache license, version 2.0"]
    texts += ["".join(rng.choice(pieces) + rng.choice(" -.\n/") for _ in range(80)) for _ in range(100)]
    texts += [f"{rng.choice(pieces)} under the mit license cc by nc" for _ in range(5)]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (at, label)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        assert found[i].n_words == len(words)
        assert sorted(found[i].phrase_words) == sorted(at for at, _ in places)
        assert set(found[i].phrase_labels) == {label for _, label in places}


def test_an_empty_table_and_a_missing_id(spark):
    docs = documents(spark, [(None, "MIT License")])
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs).first().detections[0].label == "mit"


def test_many_mentions_in_one_text_take_time_in_proportion():
    rules = signature_rules()
    text = b"see the gnu lesser general public license and the mit license. " * 40_000
    started = time.process_time()
    found = detect(text, rules)
    assert len(found) == 80_000
    assert {label for _, _, label, _ in found} == {"lgpl", "mit"}
    # Comparing every mention with all others would take hours.
    assert time.process_time() - started < 60


def test_sentences_of_license_texts_are_found():
    sentences = {
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": "zlib",
        "If a copy of the MPL was not distributed with this file, You can obtain one at": "mpl-2",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software": "unlicense",
        "The Software shall be used for Good, not Evil.": "json",
        "This product includes software developed by the OpenSSL Project": "openssl",
    }
    for sentence, label in sentences.items():
        assert labels(sentence) == [label]

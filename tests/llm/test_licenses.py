import math
import random
from collections import Counter

import pytest

from trendlake.llm import license_texts as T
from trendlake.llm.license_texts import RESERVED, licence_texts
from trendlake.llm.licenses import LicenceMatcher, scan_licences, telling, terms_of

FILES = [
    ("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code\nmore code"), ("a/b/c/y.py", None),
    ("a/b/LICENSE.txt", "intro\n  Licensed under the Apache License, Version 2.0.\nmore"), ("a/b/z.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"),
    ("other/q.py", "the license of this text isn't stated here, in the version under review"), ("q.py", ""), (None, "All rights reserved."), (None, "text"),
    ("a/x.py", "code\nmore code"), ("ab/r.py", "none"),
]


def test_own_notice_or_nearest_folder_above(spark):
    files = spark.createDataFrame([(*f, 1) for f in FILES], "path string, text string, licence int")
    rows = scan_licences(files).collect()
    got = {(r.path, r.licence, r.licence_from) for r in rows}
    assert len(rows) == len(FILES) and got == {
        ("a/LICENSE", "MIT", "a/LICENSE"), ("a/x.py", "MIT", "a/LICENSE"), ("a/b/c/y.py", "Apache-2.0", "a/b/LICENSE.txt"),
        ("a/b/LICENSE.txt", "Apache-2.0", "a/b/LICENSE.txt"), ("a/b/z.py", "GPL-3.0", "a/b/z.py"), ("other/q.py", None, None), ("q.py", None, None),
        (None, "all rights reserved", None), (None, None, None), ("ab/r.py", None, None)}


def test_a_licence_at_the_top_holds_for_all(spark):
    files = spark.createDataFrame([("COPYING", "All rights reserved."), ("x", "a"), ("d/e/f", "b")], "path string, text string")
    assert {r.licence for r in scan_licences(files).collect()} == {"all rights reserved"}
    assert scan_licences(files.limit(0)).collect() == []


def test_an_unrecognised_licence_file_hides_those_above(spark):
    files = spark.createDataFrame([("LICENSE", "Released under the MIT License."), ("x", "a"), ("vendor/LICENSE", "terms of our own"), ("vendor/lib/y", "b")], "path string, text string")
    assert {(r.path, r.licence, r.licence_from) for r in scan_licences(files).collect()} == {
        ("LICENSE", "MIT", "LICENSE"), ("x", "MIT", "LICENSE"), ("vendor/LICENSE", "unknown", "vendor/LICENSE"), ("vendor/lib/y", "unknown", "vendor/LICENSE")}


STATED = {  # wordings as they stand in files
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
    "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
    "Licensed under the BSD 2-Clause License.": "BSD-2-Clause",
    "This file is subject to the terms of the Mozilla Public License, version 1.1.": "MPL-1.1",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "# SPDX-License-Identifier: GPL-2.0-or-later\ncode": "GPL-2.0",
    "The MIT License (MIT)": "MIT",
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Everyone is permitted to copy this license document.": "GPL-3.0",
    "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 2.1, February 1999": "LGPL-2.1",
    "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS": "Apache-2.0",
    "Copyright (c) 2020 A. Writer\nAll rights reserved.\n\n" + T.BSD_START + "\n\n" + T.BSD_WARRANTY: "BSD-2-Clause",
    "Copyright (c) 2020 A. Writer\nAll rights reserved.\n\n" + T.BSD_START + "\n\n3. " + T.BSD_NAMES + "\n\n" + T.BSD_WARRANTY: "BSD-3-Clause",
    "Copyright (c) 2020 A. Writer\n\n" + T.MIT_TERMS + "\n\n" + T.MIT_NOTICE + "\n\n" + T.WARRANTY: "MIT",
    "/*\n * Copyright 2020 A. Writer\n *\n * " + T.MPL_HEADER.replace("\n", "\n * ") + "\n */\nint main();": "MPL-2.0",
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\n\nimport os": "GPL-2.0",
    "We read the license and gave permission to use version 2 of the software.": None,
    "A general public, a library and a license to print money.": None,
}


def test_versions_and_telling_words_decide(spark):
    files = spark.createDataFrame([(f"d{i}/f", text) for i, text in enumerate(STATED)], "path string, text string")
    got = {r.path: r.licence for r in scan_licences(files).collect()}
    assert {text: got[f"d{i}/f"] for i, text in enumerate(STATED)} == STATED


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_no_match_is_missed_against_all_cosines(least):
    """Passages of made-up mixtures of licence words, compared with every licence text in full."""
    texts, draw = licence_texts(), random.Random(5)
    words = [t for x in texts.values() for text in x for t in terms_of(text)]
    matcher = LicenceMatcher(texts, 1000, {t: draw.randrange(900) for t in set(words)}, least)
    weigh = lambda terms: {t: n * matcher.rarity.get(t, matcher.other) for t, n in Counter(terms).items()}
    norm = lambda w: math.sqrt(sum(x * x for x in w.values()))
    notices = [(name, terms_of(text)) for name, x in texts.items() for text in x]
    found = 0
    for _ in range(300):
        _, terms = draw.choice(notices)
        line = " ".join([t for t in terms if draw.random() < 0.9] + draw.choices(words, k=draw.randrange(4)))
        ours, best = weigh(terms_of(line)), 0.0
        for name, terms in notices:
            if name != RESERVED and telling(terms) == telling(ours):
                theirs = weigh(terms)
                best = max(best, sum(w * ours.get(t, 0) for t, w in theirs.items()) / (norm(theirs) * norm(ours)) if ours else 0)
        licence, cosine = matcher.best(line)
        if best >= least:
            assert cosine == pytest.approx(min(best, 1.0))
            found += 1
        else:
            assert licence in (None, RESERVED)
    assert found > 100

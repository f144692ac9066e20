import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path, PurePosixPath

import pytest

from quadrille.llm.license_templates import NOTICES, PROPRIETARY, TEMPLATES, FULL_TEXTS
from quadrille.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.support import assert_no_python_udfs
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id bigint, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
CODE = "def main():\n    return compute(arguments)\n" * 20


def header(spdx_id):
    """Return the license's longest notice as a wrapped comment below a dummy copyright line."""
    notice = max((text for notice_id, text in NOTICES if notice_id == spdx_id), key=len)
    return "# Copyright 2020 Someone. All rights reserved.\n#\n" + textwrap.indent(
        textwrap.fill(notice, 70), "# "
    )


def test_classifies_notices_anywhere_in_file(spark):
    spdx_ids = ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause")
    spdx_ids += ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0")
    cases = {f"{header(spdx_id)}\n{CODE}": spdx_id for spdx_id in spdx_ids} | {
        f"{CODE * 1_000}// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        f"Some prose comes first. {MIT} And more of it follows on the same line.": "MIT",
        "words\nLicensed under CC BY-NC 4.0.\nwords": "CC-BY-NC-4.0",
        "Licenced under CC BY 4.0": "CC-BY-4.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3": "GPL-3.0",
        "(c) Someone. All rights reserved.": PROPRIETARY,
        "The angler lost a license under the bridge and asked for permission to look.": None,
        "License": None,
        "# SPDX-License-Identifier: MIT OR Apache-2.0\ncode": "MIT OR Apache-2.0",
        f"/* SPDX-License-Identifier: (GPL-2.0+ WITH Some-exception) */ {MIT}": "(GPL-2.0+ WITH Some-exception)",
        "SPDX-License-Identifier: MIT OR ISC\nSPDX-License-Identifier: Zlib.": "(MIT OR ISC) AND Zlib",
        "This file is not licensed under the MIT License": None,
        f"It is no longer released under the MIT License. {APACHE}": "Apache-2.0",
        header("GPL-3.0")
        .replace("version 3", "version 1")
        .replace("All rights reserved.", ""): UNRECOGNISED,
        "Licensed under the Apache License, Version 1.1.": UNRECOGNISED,
        textwrap.indent(dict(FULL_TEXTS)["BSD-3-Clause"], "// ", bool)
        + CODE * 9: "BSD-3-Clause",
        CODE: None,
        "": None,
        None: None,
    }
    licenses_df = scan_licenses(
        make_df(
            spark, [(n, f"r{n}/a.py", text) for n, text in enumerate(cases)], SCHEMA
        )
    )
    assert_no_python_udfs(licenses_df)
    assert [row.license for row in sorted(licenses_df.collect())] == list(
        cases.values()
    )


def test_file_inherits_nearest_license_unless_it_has_its_own_notice(spark):
    cases = {
        (1, "r/LICENSE", MIT): ("MIT", "own", "r/LICENSE"),
        (2, "r/a/b/c.py", CODE): ("MIT", "inherited", "r/LICENSE"),
        (3, "r/lib/COPYING.txt", APACHE): ("Apache-2.0", "own", "r/lib/COPYING.txt"),
        (4, "r//lib/./deep/d.py", None): (
            "Apache-2.0",
            "inherited",
            "r/lib/COPYING.txt",
        ),
        (5, "r/library/e.py", ""): ("MIT", "inherited", "r/LICENSE"),
        (6, "r/a/license.py", APACHE): ("Apache-2.0", "own", "r/a/license.py"),
        (7, "r/odd/LICENCE", "Ask us first."): (UNRECOGNISED, "own", "r/odd/LICENCE"),
        (8, "r/odd/f.py", CODE): (UNRECOGNISED, "inherited", "r/odd/LICENCE"),
        (11, "r/a/license_utils.py", CODE): ("MIT", "inherited", "r/LICENSE"),
        (12, "r/v/LICENSE-2.0.txt", APACHE): (
            "Apache-2.0",
            "own",
            "r/v/LICENSE-2.0.txt",
        ),
        (13, "r/v/license_plates.txt", CODE): (
            "Apache-2.0",
            "inherited",
            "r/v/LICENSE-2.0.txt",
        ),
        (9, "other/g.py", CODE): (None, "none", None),
        (10, None, CODE): (None, "none", None),
        (None, "r/h.py", CODE): ("MIT", "inherited", "r/LICENSE"),
    }
    rows = [(*file, "clash") for file in cases] * 2
    licenses_df = scan_licenses(make_df(spark, rows, f"{SCHEMA}, license string"))
    assert {row.similarity for row in licenses_df.collect()} == {1, 0, None}
    assert_same_rows(
        licenses_df.drop("similarity"),
        [(*file[:2], *expected) for file, expected in cases.items()] * 2,
    )


def test_similarity_is_tf_idf_cosine_with_ties_broken_by_name(spark):
    templates = [("b", "license x"), ("a", "license y")]
    files_df = make_df(spark, [(1, "f", "license x x"), (2, "f", "license")], SCHEMA)
    first, second = sorted(
        scan_licenses(
            files_df, templates=templates, min_similarity=0, min_margin=0
        ).collect()
    )
    # "license" has idf 1; all other terms have idf 1 + ln 2, which is also the tf of a term that occurs twice.
    idf = 1.693147
    cosine = (1 + idf**3 + idf**2) / (
        (1 + idf**4 + 2 * idf**2) * (1 + 2 * idf**2)
    ) ** 0.5
    assert (first.license, first.similarity, second.license) == (
        "b",
        pytest.approx(cosine, abs=1e-5),
        "a",
    )
    assert (
        max(
            scan_licenses(files_df, templates=templates, min_similarity=0).collect()
        ).license
        == UNRECOGNISED
    )


def test_system_license_texts_are_identified_or_marked_unrecognised(spark):
    expected = {
        name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")
    } | {"BSD": "BSD-3-Clause"}
    expected |= {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-3": "LGPL-3.0",
    }
    expected |= dict.fromkeys(
        ["Artistic", "GFDL-1.2", "GFDL-1.3", "GPL-1", "MPL-1.1"], UNRECOGNISED
    )
    paths = [Path("/usr/share/common-licenses", name) for name in expected]
    if not all(map(Path.exists, paths)):
        pytest.skip("this system has no folder of common licences")
    files_df = make_df(
        spark,
        [(n, f"r{n}/COPYING", path.read_text()) for n, path in enumerate(paths)],
        SCHEMA,
    )
    assert [row.license for row in sorted(scan_licenses(files_df).collect())] == list(
        expected.values()
    )


def test_scan_matches_reference_tf_idf_and_parent_directory_lookup(spark):
    def count_terms(text):
        words = re.findall(
            r"[^\W_]+(?:\.[0-9]+)?", text.lower().replace("licenc", "licens")
        )
        return Counter([*words, *pairwise(words)])

    def vectorize(text):
        idf = {
            term: 1 + math.log(len(dict(TEMPLATES)) / max(1, doc_freqs[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def find_best_match(text):
        query = vectorize(text)
        return max(
            (sum(query.get(term, 0) * x for term, x in vector.items()), name)
            for name, vector in vectors
        )

    doc_freqs = Counter(
        term
        for _, term in {
            (name, term) for name, text in TEMPLATES for term in count_terms(text)
        }
    )
    vectors = [(name, vectorize(text)) for name, text in TEMPLATES]
    rng = random.Random(0)
    folders = sorted(
        {PurePosixPath("r", *rng.choices("ab", k=rng.randint(1, 4))) for _ in range(60)}
    )
    license_texts = dict(
        zip(
            rng.sample(folders, 6),
            (f"(c) Made Up\n{text[:-40]}" for _, text in FULL_TEXTS[::2]),
        )
    )
    rows = [(f"{folder}/LICENSE", text) for folder, text in license_texts.items()] + [
        (f"{f}/x.c", CODE) for f in folders
    ]
    for row in scan_licenses(
        make_df(spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA)
    ).collect():
        ancestor_texts = [
            license_texts[folder]
            for folder in PurePosixPath(row.path).parents
            if folder in license_texts
        ]
        similarity, name = (
            find_best_match(ancestor_texts[0]) if ancestor_texts else (None, None)
        )
        assert (row.license, row.similarity) == (
            name,
            pytest.approx(similarity, abs=1e-5),
        )


def test_scan_licenses_handles_empty_input(spark):
    assert scan_licenses(make_df(spark, [], SCHEMA)).isEmpty()

from starloom.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from starloom.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df
from tests.support import get_query_plan, values

# License notices assembled for these tests; the copyright holders are fictional.
BSD = """/* Copyright (c) 2020 Nobody, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = """ * 3. Its name may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement: It includes software by Nobody.
"""
ZLIB = """Permission is granted to anyone to use this software for any purpose:
1. The origin of this software must not be misrepresented. An acknowledgment would be appreciated.
2. Altered source versions must be plainly marked as such, and must not be misrepresented."""
GFDL = "Under the GNU Free Documentation License, Version 1.3 or any later version."
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL = """# You can redistribute it under the terms of the GNU
# General Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version."""
MPL = """Mozilla Public License Version 2.0

"Secondary License" means either the GNU General Public License, Version 2.0, or the GNU Affero
General Public License, Version 3.0."""
APACHE = """Apache License

Version 2.0

"License" shall mean the terms for use, reproduction, and distribution as defined by Sections 1
through 9 of this document."""

CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (MIT_GRANT + "An aside. " + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT_GRANT, [], "unknown"),
    (MIT_GRANT + "This licence is void on Sundays. " + MIT_NOTICE, [], "unknown"),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, ["BSD-4-Clause"], "permissive"),
    (ZLIB, ["Zlib"], "permissive"),
    (GFDL, ["GFDL-1.3-or-later"], "copyleft"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Under the GNU Lesser General Public Licence v. 2.1.",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    ("SPDX-License-Identifier: AGPL-3.0-or-later", ["AGPL-3.0-or-later"], "copyleft"),
    (MPL, ["MPL-2.0"], "copyleft"),
    (APACHE, ["Apache-2.0"], "permissive"),
    (GPL.replace("# General", "# Library General"), ["LGPL-2.0-or-later"], "copyleft"),
    ("SPDX-License-Identifier: GPL-1.0+", ["GPL-1.0-or-later"], "copyleft"),
    ("GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "junk | junk\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Released under the MIT License.\nArt: CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    ("Creative Commons Attribution-ShareAlike 4.0", ["CC-BY-SA-4.0"], "copyleft"),
    (
        "See https://creativecommons.org/licenses/by-nc-nd/2.5/",
        ["CC-BY-NC-ND-2.5"],
        "proprietary",
    ),
    ("Photo: CC BY, in edition 3.0 of the book", ["CC-BY"], "permissive"),
    ("http://www.apache.org/licenses/LICENSE-2.0", ["Apache-2.0"], "permissive"),
    ("SPDX-License-Identifier: MIT", ["MIT"], "permissive"),
    ("A reliable friend reserved the domain, with my permission.", [], "none"),
    ("ALL RIGHTS RESERVED", ["All-Rights-Reserved"], "proprietary"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Sie kam mit dem Zug.", [], "none"),
    (
        "Plain words. " * 200_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_license_notices(spark):
    result = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _, _ in CASES))
    ).toArrow()
    expected = [
        (doc_id, licenses, category)
        for doc_id, (_, licenses, category) in enumerate(CASES)
    ]
    assert values(result, "doc_id", "licenses", "category") == expected
    assert values(result, "doc_id", "sentence_ids")[4] == (
        4,
        ["mit_grant", "unknown", "mit_notice"],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "CC0"), (1, "CC0"), (None, "CC0. CC0.")])
    )
    assert values(result_df, "doc_id", "licenses") == [
        (n, ["CC0-1.0"]) for n in (None, 1, 1)
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    plan = get_query_plan(scan_licenses(docs_df), capsys)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_rules_reference_only_known_sentences_and_categories():
    assert all({*rule.sentences} <= SENTENCE_PATTERNS.keys() for rule in RULES)
    assert {rule.category for rule in RULES} == set(CATEGORIES)

from pyspark.sql import functions as F

from grantline.llm import jobs
from grantline.llm.licence_rules import ALL_RIGHTS_RESERVED
from grantline.llm.licences import scan_licences
from tests.llm.made_up import EDGE_CASE_ROWS, as_multiset, random_text

# The copyright holders are fictitious.
COPYRIGHT_HEADER = (
    "Copyright (c) 2020 Example Inc. and friends\nAll rights reserved.\n\n"
)
BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
BSD_BINARY = """2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """3. Neither the name of Example Inc. nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific prior written permission.
"""
WARRANTY_DISCLAIMER = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software,
to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU Lesser General Public License as published by
 * the Free Software Foundation, either version 2.1 of the License, or
 * (at your option) any later version.
 */"""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not"

CASES = {
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT
    + WARRANTY_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + WARRANTY_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY + BSD_SOURCE + WARRANTY_DISCLAIMER: ([], "unknown"),
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + "3. You must send us a postcard.\n"
    + WARRANTY_DISCLAIMER: ([], "unknown"),
    COPYRIGHT_HEADER + MIT: (["MIT"], "permissive"),
    GPL: (["LGPL-2.1-or-later"], "copyleft"),
    APACHE: (["Apache-2.0"], "permissive"),
    "int x;\n// SPDX-License-Identifier: GPL-2.0+\nint y;": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    MPL: (["MPL-2.0"], "copyleft"),
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 Licence.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Released under the MIT License. Licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    "RELEASED UNDER GPLv3!\nReleased under GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "© 2021 Exemple, tous droits réservés": ([ALL_RIGHTS_RESERVED], "reserved"),
    "This work is not released under the MIT License.": ([], "unknown"),
    "This work is not\nreleased under the MIT License.": ([], "unknown"),
    "She lost her driving licence.": ([], "unknown"),
    "Er kam mit dem Zug.": ([], "none"),
    random_text(0, 40_000)
    + "\nReleased under the MIT License.": (["MIT"], "permissive"),
}


def test_detects_licences_by_sentence_sequence(docs_of):
    actual = scan_licences(docs_of(enumerate(CASES))).orderBy("doc_id").collect()
    assert [(row.licences, row.licence_terms) for row in actual] == list(CASES.values())
    assert (
        " ".join(actual[1].licence_sentences)
        == "copyright rights_reserved bsd_grant bsd_source bsd_binary as_is"
    )


def test_job_detects_every_licence_notice(spark, corpus_dir, documents):
    licence_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    actual = (
        jobs.document_licences(spark, corpus_dir).join(documents, "doc_id").collect()
    )
    assert len(actual) == documents.count() and any(row.licences for row in actual)
    for row in actual:
        assert row.licences == sorted(
            licence
            for notice, licence in licence_by_notice.items()
            if notice in row.text
        )


def test_handles_edge_cases(odd_docs):
    actual = scan_licences(odd_docs.withColumn("licences", F.lit("replaced"))).collect()
    assert as_multiset([row[:-3] for row in actual]) == as_multiset(EDGE_CASE_ROWS)
    assert all(row[-3:] == ([], "none", []) for row in actual)
    assert scan_licences(odd_docs.limit(0)).collect() == []

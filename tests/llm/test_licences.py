import time

import pytest

from shelfmark.llm import licences as lic


def found(text):
    return [(x["licence"], text[x["start"]:x["end"]]) for x in lic.find_licences(text)]


def test_names_and_their_places():
    text = "No full stop here\nReleased under the MIT License.\nÉn. Licensed under CC BY-NC 4.0. A driving license!"
    assert found(text) == [("MIT", "Released under the MIT License"), ("CC-BY-NC", "Licensed under CC BY-NC 4.0")]
    assert found("") == lic.find_licences(None) == []


def test_quoted_sentences_need_their_order():
    grant, notice, as_is = (lic.SENTENCES[k][0] for k in ("mit-grant", "mit-notice", "as-is"))
    whole = lic.find_licences(f"{grant}: {notice.replace(' all ', chr(10) + 'all ')}. {as_is}.")
    assert [x["rule"] for x in whole] == ["mit-grant mit-notice as-is"]
    assert lic.find_licences(f"{notice}. {grant}.") == []
    assert lic.find_licences(f"{grant}. a. b. {notice}.")[0]["licence"] == "MIT"
    assert lic.find_licences(f"{grant}. a. b. c. {notice}.") == []


@pytest.mark.parametrize(("licence", "text"), [
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE.md file for details."),
    ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020"),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
     "the following conditions\nare met:\n\n1. Redistributions of source code must retain the above copyright\n   notice, "
     "this list of conditions and the following disclaimer."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
     "granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not"),
    ("MPL", "Mozilla Public License Version 2.0\n==================================\n"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n"),
    ("LGPL", "                  GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n"),
    ("AGPL", "Licensed under AGPL-3.0."),
    ("GPL", "SPDX-License-Identifier: GPL-2.0-or-later\n"),
    ("CC0", "Released under CC0 1.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA", "Licensed under CC BY-NC-SA 4.0"),
])
def test_published_wording(licence, text):
    assert [x["licence"] for x in lic.find_licences(text)] == [licence]


def test_several_names_in_one_sentence():
    assert found("Dual-licensed under the MIT License and the Apache License, Version 2.0.") == [
        ("MIT", "Dual-licensed under the MIT License"), ("Apache", "Apache License, Version 2.0")]
    assert found("Studies published under Mitchell at MIT. Available under mitigation.") == []


def test_long_runs_take_linear_time():
    began = time.time()
    for run in (". " * 100_000, "the " * 50_000, "under the " * 20_000, "\n" * 200_000, "MIT License\n\n" * 5_000):
        lic.find_licences("license. " + run)
    assert time.time() - began < 20


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GNU = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_notices_that_run_over_several_sentences():
    assert [(x["licence"], x["rule"]) for x in lic.find_licences(APACHE)] == [("Apache", "apache-name apache-use apache-copy")]
    for mark in ":;":
        for licence, name in (("GPL", "General Public License"), ("LGPL", "Lesser General Public License"),
                              ("AGPL", "Affero General Public License")):
            assert [x["licence"] for x in lic.find_licences(GNU.format(mark, name))] == [licence]


def test_report(spark, tmp_path):
    rows = [(1, "Licensed under the Apache License, Version 2.0."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: r.licences for r in lic.licence_report(spark, str(tmp_path)).collect()} == {1: ["Apache"], 2: []}

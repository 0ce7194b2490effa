from importlib.resources import files as package_files

from shelfspark.llm.licences import scan_licences


def test_notices_and_inheritance(spark):
    rows = [
        (1, "LICENSE", "Released under the MIT License."), (2, "main.py", "print()\n"),
        (3, "lib/COPYING.txt", "x\r\nThis work is licensed under the GNU General Public License, version 3.\ny"),
        (4, "lib/a/b/code.py", "code"), (5, "lib/a/own.py", "# Licensed under the Apache License, Version 2.0 (the \"License\")\ncode"),
        (6, "library/code.py", None), (7, None, "text"), (8, "lib/a/LICENSE", "All rights reserved, no license at all for this thing"),
        (9, "lib/text", "Licensed under CC BY-NC 4.0."), (9, "lib/text", "Licensed under CC BY-NC 4.0."), (None, "lib/a/none", ""),
        (10, "docs/long", "word " * 50_000 + "\nreleased under the mit license")]
    files = spark.createDataFrame([(*row, "x") for row in rows], "file_id int, path string, text string, licence string")
    found = sorted(((r.file_id or 0), r.licence, r.origin) for r in scan_licences(files).collect())
    assert found == [
        (0, "GPL-3.0", "directory"), (1, "MIT", "notice"), (2, "MIT", "directory"), (3, "GPL-3.0", "notice"), (4, "GPL-3.0", "directory"),
        (5, "Apache-2.0", "notice"), (6, "MIT", "directory"), (7, None, None), (8, "GPL-3.0", "directory"), (9, "CC-BY-NC-4.0", "notice"),
        (9, "CC-BY-NC-4.0", "notice"), (10, "MIT", "notice")]
    assert scan_licences(files.limit(0)).collect() == []


def test_whole_texts_and_headers(spark):
    def full(licence, start=""):
        text = (package_files("shelfspark.llm") / "licence_texts" / f"{licence}.txt").read_text("utf-8")
        return text[text.index(start):]

    gpl = "GNU General Public License"
    header = f"""This program is free software; you can redistribute it and/or modify
it under the terms of the {gpl} as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
    texts = {
        "title": ("LICENSE", "  GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991\n", "GPL-2.0"),
        "gpl2": ("a/LICENSE", full("GPL-2.0"), "GPL-2.0"), "gpl3": ("b/COPYING", full("GPL-3.0"), "GPL-3.0"),
        "lgpl": ("c/LICENSE", full("LGPL-2.1"), "LGPL-2.1"),
        "bsd3": ("d/LICENSE", "Copyright 2020 Some One\n\n" + full("BSD-3-Clause", "Redistribution"), "BSD-3-Clause"),
        "bsd2": ("e/LICENSE", full("BSD-2-Clause", "Redistribution"), "BSD-2-Clause"),
        "mit": ("f/LICENSE", full("MIT", "Permission"), "MIT"), "isc": ("g/LICENSE", full("ISC", "Permission"), "ISC"),
        "hash": ("h/a.py", "# " + header.replace("\n", "\n# ") + "\nimport os\n" + "x = compute(y)\n" * 99, "GPL-2.0"),
        "star": ("h/a.c", "/*\n" + full("MIT", "Permission") + "*/\nint main() {}\n" + "call(value);\n" * 999, "MIT"),
        "unversioned": ("i/LICENSE", gpl.upper(), "GPL-2.0"), "below": ("a/b/code.py", "code", "GPL-2.0"),
    }
    files = spark.createDataFrame([(i, path, text) for i, (path, text, _) in texts.items()], "file_id string, path string, text string")
    found = {row.file_id: row for row in scan_licences(files).collect()}
    assert {i: row.licence for i, row in found.items()} == {i: licence for i, (_, _, licence) in texts.items()}
    assert {i for i, row in found.items() if row.origin == "directory"} == {"unversioned", "below"}


def test_short_names_denials_and_expressions(spark):
    notices = {
        "Licensed under the GPL v3.": "GPL-3.0", "GNU General Public License v2 or later": "GPL-2.0", "Released under the LGPLv3": "LGPL-3.0",
        "Not licensed under the MIT License": None, "This is not released under the GPL v3.\nReleased under the MIT License": "MIT",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "Apache-2.0 OR MIT", "// SPDX-License-Identifier: MIT": "MIT"}
    files = spark.createDataFrame([(text, None, text) for text in notices], "file_id string, path string, text string")
    assert {row.file_id: row.licence for row in scan_licences(files).collect()} == notices

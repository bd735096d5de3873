"""Licence notices in made-up documents."""

import textwrap

from kirana.llm import licences

LGPL_HEADER = """\
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version."""


def test_families_and_unknown(spark):
    docs = [(i, f"Some words first.\n{notices[0]}\nlast") for i, notices in enumerate(licences.NOTICES.values())]
    docs += [(100, "You need a license to fish here."), (101, None), (102, ""), (103, "License license license"), (104, "x " * 5000)]
    docs += [(105, "Licensed under the Apache License Version 2.0"), (106, "This module is released under the MIT licence and the MIT License.")]
    got = licences.find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = {(r.doc_id, r.paragraph): r.family for r in got}
    expected = {(i, 1): f for i, f in enumerate(licences.NOTICES)} | {(105, 0): "apache", (106, 0): "mit"}
    assert found == expected
    assert all(0.5 <= r.probability <= 1 for r in got)


def test_licences_of_no_known_family(spark):
    """Licences that training knows nothing of, and other sentences in the same words."""
    texts = [
        "Licensed under the Eclipse Public License, Version 2.0.", "Open Software License", "Released under the ISC License.",
        "Text is available under the terms of service.", "This work is licensed under the Open Software License, version 3.0.",
        "This program is licensed under the European Union Public Licence, version 1.2.", "Released under the zlib License.",
        "You can redistribute this library under the terms of the Artistic License as published by the Perl Foundation.",
        "This project is licensed under the terms of the Boost Software License.",
    ]
    found = licences.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r.doc_id, r.family) for r in found.collect()] == []


def test_wrapped_notices(spark):
    """A notice counts as a whole however its lines are broken, also between other lines."""
    long = [(f, t) for f, texts in licences.NOTICES.items() for t in texts if len(t) > 60]
    docs = [(i, "Some words first.\n" + "\n".join(textwrap.wrap(t, 60)) + "\nlast") for i, (_, t) in enumerate(long)]
    docs += [(100, f"/*\n{LGPL_HEADER}\n */\nint main;"), (101, "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.")]
    docs += [(102, "This project is licensed under the terms\nof the MIT license.\nThis work is licensed under the GNU General\nPublic License, version 3."), (103, "Released under\n\nthe terms of\n\na license.")]
    got = licences.find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.paragraph, r.family) for r in got)
    expected = [(i, 1, f) for i, (f, _) in enumerate(long)]
    assert found == expected + [(100, 1, "lgpl"), (101, 0, "mit"), (101, 1, "apache"), (102, 0, "mit"), (102, 2, "gpl")]
    assert all(r.similarity == 1 for r in got)


def test_no_rows(spark):
    assert licences.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0

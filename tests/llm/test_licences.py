import hashlib
import textwrap
from pathlib import Path

import pytest

from sievelab.llm import jobs
from sievelab.llm.licence_catalogue import MIT, iter_licence_texts
from sievelab.llm.licences import (
    canonicalize_text,
    build_licence_catalogue,
    scan_licences,
)
from sievelab.runtime import create_small_table
from tests.llm.corpus import documents, generate_text
from tests.support import to_pandas, rows, read_stored_table

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def test_canonicalize_text(spark):
    # The copyright holders are fictitious.
    cases = {
        " * Copyright (c) 2020 Ann Example\n * All Rights Reserved.\n * Use it.": "useit",
        "© Example Ltd\r\n(C) 1999 Bo\nThe above\ncopyright notice stays": "theabovecopyrightnoticestays",
        "(c) A non-commercial LICENCE & the copyright\nowner": "canoncommerciallicenseandthecopyrightholder",
        "Copyright 2020 Ann B. Example <a@b.example>. Commercial use is prohibited.": "commercialuseisprohibited",
        "Made in 2020, © Example Co., Ltd. and friends. Sell it!": "madein2020sellit",
        "Copyright: Ann\nMind the copyright: it matters": "mindthecopyrightitmatters",
        "The programmer’s programme: https://x.example": "theprogrammersprogramhttpxexample",
    }
    assert (
        dict(
            rows(
                documents(spark, enumerate(cases)).select(
                    "text", canonicalize_text("text")
                )
            )
        )
        == cases
    )


def test_reformatted_licences_match_and_altered_ones_do_not(spark):
    rewrapped = textwrap.fill(MIT.replace("sublicense", "sub-license").upper(), 50)
    texts = [
        textwrap.indent(
            f"The MIT Licence (MIT)\nCopyright 2031 Made-Up Ltd.\n{rewrapped}", "// "
        ),
        MIT.replace("free of charge", "for a fee"),
        f"{generate_text(1, 50)}\nreleased under the mit licence\n{generate_text(2, 50)}\n# SPDX-License-Identifier: GPL-3.0",
        f"{generate_text(1, 50)}\n\nLicensed under the Apache\nLicense, Version 2.0.\n\n{generate_text(2, 50)}",
        "This is not released under the MIT License.",
    ]
    result_df = scan_licences(documents(spark, enumerate(texts)))
    expected = [
        ("MIT", []),
        (None, []),
        (None, ["GPL-3.0", "MIT"]),
        (None, ["Apache-2.0"]),
        (None, []),
    ]
    assert [row[2:] for row in rows(result_df)] == expected


def test_strips_only_copyright_notice_at_any_position(spark):
    # The copyright holder is fictitious.
    notice = "Copyright (c) 2018-2020 Ann Example"
    one_line = " ".join(MIT.split())
    cases = {
        f"{notice}. {one_line}": "MIT",
        f"{notice} {one_line}": "MIT",
        f"The MIT License (MIT) {notice}, Inc. All rights reserved. {one_line}": "MIT",
        f"{MIT} {notice}": "MIT",
        f"{notice}. Commercial use is prohibited.\n{MIT}": None,
        f"{notice}, for non-commercial purposes\n{MIT}": None,
        f"{notice} Inc. Pay first.\n{MIT}": None,
    }
    assert [
        row[2] for row in rows(scan_licences(documents(spark, enumerate(cases))))
    ] == list(cases.values())


def test_licence_matches_with_named_holder_but_not_with_changed_terms(spark):
    # The copyright holder is fictitious.
    bsd_text = next(
        text for licence, text in iter_licence_texts() if licence == "BSD-3-Clause"
    )
    for holder in (
        "the copyright holder",
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
        "THE COPYRIGHT HOLDER",
    ):
        bsd_text = bsd_text.replace(holder, "Made-Up\nWorks, Inc.")
    assert bsd_text.count("Made-Up") == 3
    texts = [
        bsd_text,
        bsd_text.replace("IN NO EVENT", "IN ANY EVENT"),
        bsd_text.replace("Inc.", f"Inc. {generate_text(1, 30)}", 1),
    ]
    assert [
        row[2] for row in rows(scan_licences(documents(spark, enumerate(texts))))
    ] == ["BSD-3-Clause", None, None]


def test_plan_uses_broadcast_join_and_no_python_udfs(odd_docs, capsys):
    scan_licences(odd_docs).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="This system keeps no licence texts."
)
def test_long_licence_digests_match_system_texts(spark):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3.0": "GPL-3",
        "LGPL-3.0": "LGPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    docs = documents(
        spark,
        enumerate((SYSTEM_LICENCES / name).read_text() for name in files.values()),
    )
    assert [row[2] for row in rows(scan_licences(docs))] == list(files)


def test_handles_edge_case_rows_with_custom_catalogue(spark, odd_docs):
    custom_licences = [
        ("B", generate_text(4, 120).title()),
        ("A", generate_text(4, 120)),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue = build_licence_catalogue(
        create_small_table(spark, custom_licences, "licence string, text string")
    )
    rows_by_id = {
        row.doc_id: row for row in scan_licences(odd_docs, catalogue).collect()
    }
    assert len(rows_by_id) == 9
    assert {
        doc_id: row.licence
        for doc_id, row in rows_by_id.items()
        if row.licence or row.notices
    } == {4: "A"}
    assert rows_by_id[1].digest == rows_by_id[2].digest == hashlib.sha256().hexdigest()
    assert scan_licences(odd_docs.limit(0), catalogue).isEmpty()


def test_detects_all_notices_in_corpus(spark, data):
    report = to_pandas(jobs.licence_report(spark, data)).merge(
        read_stored_table(data, "documents"), how="right"
    )
    assert (
        report.notices.map(len).gt(0)
        == report.text.str.contains("Licens|rights reserved", na=False)
    ).all()

    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    licence_by_text = {
        normalize(text): licence for licence, text in iter_licence_texts()
    }
    expected = [
        sorted(
            {licence_by_text.get(normalize(line)) for line in text.split("\n")} - {None}
        )
        for text in report.text.fillna("")
    ]
    assert report.notices.map(list).tolist() == expected

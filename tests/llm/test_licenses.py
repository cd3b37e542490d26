import pytest

from erario.llm.licenses import scan_licenses, train_license_model
from erario.llm.queries import license_findings
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support.compare import collect_sorted
from tests.support.tables import read_rows

# Synthetic notices whose wording does not appear in any template.
LICENSE_NOTICES = [
    ("MIT", "Widgetry is released under the MIT License, see the file COPYING."),
    ("Apache", "# Licensed under the Apache License,\n# Version 2.0 (the 'License');"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted if fair.",
    ),
    (
        "GPL",
        "This program is distributed under the terms of the GNU General Public License, version 2.",
    ),
    ("LGPL", "The library is licensed under the GNU Lesser\nGeneral Public License."),
    ("AGPL", "// SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("CC-BY", "Photos are licensed under CC BY 4.0, unless noted."),
    ("CC-BY-SA", "Our wiki's text is available under CC BY-SA 4.0."),
    ("CC-BY-NC", "LICENSED UNDER CC BY-NC-SA 4.0"),
    ("proprietary", "© 2031 Imaginary Press. All rights reserved."),
]
NON_LICENSE_TEXTS = [
    "She was licensed to practise under the rules of the board.",
    "The report was released under pressure from the general public.",
    "MIT researchers reserved all rooms, and the rights of guests were respected.",
    "An Apache server needs version 2.0 of the module.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [(doc_id, generate_text(30, doc_id)) for doc_id in range(100)])
    )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    texts = [*(text for _, text in LICENSE_NOTICES), *NON_LICENSE_TEXTS]
    results = collect_sorted(
        scan_licenses(documents(spark, enumerate(texts)), model), "doc_id", "license"
    )
    assert [family for _, family in results] == [
        *(family for family, _ in LICENSE_NOTICES),
        *["unknown"] * len(NON_LICENSE_TEXTS),
    ]


def test_scans_every_paragraph_of_long_text_and_reports_byte_offsets(spark, model):
    text = f"{LICENSE_NOTICES[-1][1]}\r\n{generate_text(100_000, 1)}\n\n{LICENSE_NOTICES[0][1]}"
    (result,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert (result.families, result.n_paragraphs) == (["MIT", "proprietary"], 3)
    spans = [
        text.encode()[finding.start : finding.end].decode().strip()
        for finding in result.findings
    ]
    assert spans == [LICENSE_NOTICES[-1][1], LICENSE_NOTICES[0][1]]


def test_license_is_unknown_when_prediction_matches_no_template(spark, model):
    (result,) = scan_licenses(
        documents(spark, [(1, "We debated the MIT License at length.")]), model
    ).collect()
    assert (result.license, [finding.family for finding in result.findings]) == (
        "unknown",
        ["MIT"],
    )


def test_handles_edge_cases(spark):
    assert (
        collect_sorted(
            scan_licenses(documents(spark, edge_case_rows())), "license", "families"
        )
        == [("unknown", [])] * 9
    )


def test_report_finds_all_sample_notices_without_false_positives(spark, large_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    expected = {
        row["doc_id"]: [
            family for family, keyword in keywords.items() if keyword in row["text"]
        ]
        for row in read_rows(large_dir, "documents")
    }
    assert (
        dict(license_findings(spark, large_dir).select("doc_id", "families").collect())
        == expected
    )

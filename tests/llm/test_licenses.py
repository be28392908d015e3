"""Tests that license matching tolerates cosmetic changes and rejects substantive ones."""

import re
import textwrap
from importlib.resources import files

import pytest

from panelcast.llm import jobs, licenses
from panelcast.llm.license_catalog import catalog
from panelcast.runtime import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.support import assert_same_rows, read_input, rows

MIT, BSD = (
    (files("panelcast.llm") / "license_texts" / f"{name}.txt")
    .read_text()
    .partition("\n")[2]
    for name in ("MIT", "BSD-3-Clause")
)
# The copyright holders and the custom license below are fictional.
CUSTOM_LICENSE = (
    "You may copy this programme whilst you keep this licence & its notice."
)


@pytest.fixture(scope="module")
def known(spark, tmp_path_factory):
    license_dir = tmp_path_factory.mktemp("licenses")
    for name, text in {
        "House": CUSTOM_LICENSE,
        "House-Twin": CUSTOM_LICENSE.upper(),
        "Blank": "---",
    }.items():
        (license_dir / f"{name}.txt").write_text(text)
    return materialize(licenses.load_known_licenses(spark, str(license_dir)))


def test_matches_full_texts_paragraphs_and_lines(spark, known):
    commented = textwrap.indent(
        textwrap.fill(BSD.replace("HOLDER OR", "OWNER OR"), 37), " * "
    )
    full_text_cases = {
        f"MIT License\n\nCopyright (c) 2031 A. Person\n{MIT}": ["MIT"],
        f"MIT License\n\nCopyright A. Person\n{MIT}": ["MIT"],
        f"Copyright 2031 A. Person\n{MIT}".replace("\n", "\r"): ["MIT"],
        re.sub(r"\d\. ", "* ", BSD): ["BSD-3-Clause"],
        MIT.upper().replace('"', "”").replace("SUBLICENSE", "sub-licence"): ["MIT"],
        f"/* © Someone\r\n * All rights reserved.\r\n{commented}\n */": [
            "BSD-3-Clause"
        ],
        CUSTOM_LICENSE.replace("whilst", "\nwhile").replace("&", "and"): [
            "House",
            "House-Twin",
        ],
    }
    other_cases = {
        "Words.\nReleased under the MIT Licence!\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "MIT",
        ],
        "Words.\n\nThis work is licensed under the GNU General\nPublic License, v3.": [
            "GPL-3.0"
        ],
        MIT.replace("free of charge", "for a fee"): [],
        f"{MIT}\nNo commercial use.": [],
        "It was never released under the MIT License.": [],
    }
    scanned_df = licenses.scan_licenses(
        documents(spark, [*full_text_cases, *other_cases]), known
    )
    expected = [(ids[0], ids) for ids in full_text_cases.values()] + [
        (None, ids) for ids in other_cases.values()
    ]
    assert [
        row[1:] for row in rows(scanned_df, "doc_id", "license_id", "licenses")
    ] == expected


def test_matches_full_text_of_long_licenses(spark, known):
    cases = []
    for name in (
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "MPL-2.0",
        "GFDL-1.3",
        "CC0-1.0",
    ):
        text = (
            files("panelcast.llm") / "long_license_texts" / f"{name}.txt"
        ).read_text()
        assert len(text.split()) > 1_000
        without_appendix = text.partition("END OF TERMS AND CONDITIONS")[0]
        # The copyright holder and the modified wording are fictional.
        with_holder = text.replace("[yyyy] [name of copyright owner]", "2031 A. Person")
        cases += [
            (variant, name)
            for variant in (text, without_appendix, textwrap.indent(with_holder, "# "))
        ]
        cases += [
            (text.replace("\nmeans", " means"), name),
            (text.replace(" not ", " ", 1), None),
        ]
    scanned_df = licenses.scan_licenses(
        documents(spark, [text for text, _ in cases]), known
    )
    assert rows(scanned_df, "doc_id", "license_id") == list(
        enumerate(name for _, name in cases)
    )


def test_edge_cases_do_not_match_and_duplicate_rows_count_once(spark, known):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, MIT), (None, "other")]
    scanned_df = licenses.scan_licenses(
        with_conflicting_columns(table(spark, records * 2)), known
    )
    expected = [(doc_id, ["MIT"] if text == MIT else []) for doc_id, text in records]
    assert_same_rows(rows(scanned_df, "doc_id", "licenses"), expected)
    assert rows(licenses.scan_licenses(documents(spark, []), known)) == []
    without_catalog_df = licenses.scan_licenses(documents(spark, [MIT]), known.limit(0))
    assert rows(without_catalog_df, "licenses") == [([],)]


def test_license_scan_job_matches_python_reference(spark, data_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower())).replace("licenc", "licens")

    templates = [(license_id, normalize(text)) for license_id, text in catalog()]
    expected = []
    for row in read_input(data_dir, "documents").to_pylist():
        text = row["text"] or ""
        segments = set(map(normalize, [text, *text.split("\n\n"), *text.split("\n")]))
        expected.append(
            (
                row["doc_id"],
                sorted({name for name, template in templates if template in segments}),
            )
        )
    assert_same_rows(
        rows(jobs.license_scan(spark, data_dir), "doc_id", "licenses"), expected
    )

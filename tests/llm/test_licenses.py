"""Test that license detection ignores formatting but requires exact wording. Copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from payloom.llm.license_texts import iter_license_texts
from payloom.llm.licenses import (
    built_in_licenses,
    canonicalize_text,
    read_licenses,
    scan_licenses,
)
from payloom.llm.queries import document_licenses
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import edge_case_documents, sample_rows

NOTICE = "Released under the MIT License."
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def license_text(name):
    return next(text for license_id, text in iter_license_texts() if license_id == name)


@pytest.mark.parametrize("name", ["MIT", "BSD-3-Clause", "Apache-2.0"])
def test_wrapped_license_text_is_not_mistaken_for_copyright_line(name):
    wrapped = (
        textwrap.fill(license_text(name), width, break_long_words=False)
        for width in range(20, 120)
    )
    assert len({canonicalize_text(text)[0] for text in wrapped}) == 1


def test_ignores_formatting_spelling_and_copyright_lines_but_not_wording(
    spark, documents
):
    mit = license_text("MIT")
    bsd = license_text("BSD-3-Clause")
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“")
        .upper()
    )
    rows = [
        (
            1,
            f"The MIT Licence\r\n\r\nCopyright © 2031 Ana Vell\r\n{textwrap.indent(mit_variant, ' * ')}",
        ),
        (
            2,
            f"(c) 2031 Ana Vell\nAll rights reserved.\n{bsd.replace('COPYRIGHT HOLDER', 'COPYRIGHT OWNER')}",
        ),
        (3, mit.replace("free of charge", "for a fee")),
        (4, f"Some code.\n{mit}\nMore code.\nlicenced under CC BY-NC 4.0"),
        (5, f"They said: {NOTICE}"),
        (6, "Copyright 2031 Ana Vell. All rights reserved."),
    ]
    result = scan_licenses(documents(rows), built_in_licenses(spark))
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert "BroadcastHashJoin" in physical_plan(result)
    assert_rows(
        result,
        [
            (1, "MIT", ["MIT"]),
            (2, "BSD-3-Clause", ["BSD-3-Clause", all_rights_reserved]),
            (3, None, []),
            (4, None, ["CC-BY-NC-4.0", "MIT"]),
            (5, None, []),
            (6, all_rights_reserved, [all_rights_reserved]),
        ],
    )


def test_clauses_may_use_bullets_and_name_the_copyright_holder(spark, documents):
    bulleted = re.sub(r"\d\. ", "\n  - ", license_text("BSD-3-Clause"))
    rows = [
        (1, bulleted.replace("the copyright holder", "Vell & Sons, Ltd.")),
        (2, re.sub(r"\d\. ", "\n\n", license_text("BSD-2-Clause"))),
        (3, bulleted.replace("Neither", "Either")),
    ]
    result = scan_licenses(documents(rows), built_in_licenses(spark))
    assert_rows(
        result.select("doc_id", "license"),
        [(1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, None)],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system carries no licence texts"
)
def test_long_licenses_are_matched_by_digest(spark, documents):
    apache, gpl, mpl = (
        (SYSTEM_LICENSES / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Ana Vell"),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX")[0].replace("http:", "https:"), "Apache-2.0"),
        (
            textwrap.indent(gpl.replace("License", "Licence"), "# ").replace(
                "\n", "\r\n"
            ),
            "GPL-3.0",
        ),
        (mpl.upper(), "MPL-2.0"),
        (apache.replace("irrevocable", "revocable"), None),
        (gpl[: len(gpl) // 2], None),
    ]
    texts, expected = zip(*cases, strict=True)
    result = scan_licenses(documents(list(enumerate(texts))), built_in_licenses(spark))
    assert_rows(result.select("doc_id", "license"), list(enumerate(expected)))


def test_edge_cases_and_notice_at_end_of_long_text(spark, documents):
    rows = [*edge_case_documents(NOTICE), (1, "filler\n" * 200_000 + NOTICE)]
    mit_rows = [(doc_id, "MIT", ["MIT"]) for doc_id in (None, 10**12, 10**12 + 1)]
    assert_rows(
        scan_licenses(documents(rows), built_in_licenses(spark)),
        [(-9, None, []), (-8, None, []), (-7, None, []), *mit_rows, (1, None, ["MIT"])],
    )


def test_custom_catalog_with_duplicate_and_blank_licenses(spark, documents, tmp_path):
    texts = {
        "Own 1.0+": "Share it.\nKeep this.",
        "Twin": "share it, keep this",
        "Blank": " ",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalog = read_licenses(spark, str(tmp_path))
    result = scan_licenses(documents([(1, "SHARE IT; KEEP THIS!"), (2, "")]), catalog)
    assert_rows(result, [(1, "Own 1.0+", ["Own 1.0+"]), (2, None, [])])


def test_empty_table(spark, documents):
    assert scan_licenses(documents([]), built_in_licenses(spark)).collect() == []


def test_query_detects_license_notices_in_sample_data(spark, medium_tables):
    rows = sample_rows(medium_tables, "documents", "doc_id", "text")
    result = document_licenses(spark, medium_tables).selectExpr(
        "doc_id", "array_contains(licenses, 'MIT')"
    )
    assert_rows(
        result, [(doc_id, NOTICE in text.splitlines()) for doc_id, text in rows]
    )

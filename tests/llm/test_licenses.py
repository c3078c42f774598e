import math
import re
import textwrap
from collections import Counter

import pytest

from churnloom.llm.license_templates import (
    FULL_TEXTS,
    PROPRIETARY,
    TEMPLATES,
    LicenseTemplate,
)
from churnloom.llm.licenses import UNRECOGNISED, scan_licenses
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_rows, settings
from tests.llm.corpus import make_prose, with_clashing_columns

FILE_SCHEMA = "doc_id long, path string, text string"
LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template.text))
}
REWORDED_MIT_NOTICE = "This project is released under the MIT license, MIT."


def as_source_comment(text):
    lines = ["Copyright 2020 Nobody", "", *textwrap.wrap(text, 70), ""]
    return "".join(f" * {line}\r\n" for line in lines) + "int main() {}\n"


# Synthetic files as (path, text, expected license, expected origin, path of the declaring file).
SOURCE_TREE_CASES = [
    (
        "LICENSE",
        f"MIT License\n\n{LONGEST_TEMPLATES['MIT']}\n\n{make_prose(1)}",
        "MIT",
        "license_file",
        "LICENSE",
    ),
    ("top.c", make_prose(2), "MIT", "inherited", "LICENSE"),
    (
        "a/COPYING.txt",
        textwrap.fill(LONGEST_TEMPLATES["GPL-2.0"]),
        "GPL-2.0",
        "license_file",
        "a/COPYING.txt",
    ),
    (
        "a/LICENSE-MIT",
        "Released under the MIT License.",
        "MIT",
        "license_file",
        "a/LICENSE-MIT",
    ),
    ("a/b/c/deep.c", None, "GPL-2.0", "inherited", "a/COPYING.txt"),
    ("/a//./odd.c", "", "GPL-2.0", "inherited", "a/COPYING.txt"),
    ("ab/sibling.c", "You need a licence to fish here.", "MIT", "inherited", "LICENSE"),
    ("a/license.py", "import os", "GPL-2.0", "inherited", "a/COPYING.txt"),
    (
        "a/own.c",
        as_source_comment(LONGEST_TEMPLATES["BSD-3-Clause"]) + "All rights reserved.",
        "BSD-3-Clause",
        "header",
        "a/own.c",
    ),
    (
        "a/end.txt",
        f"{make_prose(3, 100_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "a/end.txt",
    ),
    ("a/v/Licence", "Ask first.", UNRECOGNISED, "license_file", "a/v/Licence"),
    (
        "a/v/w/x.c",
        "Licensed under the Nonesuch License.",
        UNRECOGNISED,
        "inherited",
        "a/v/Licence",
    ),
    (None, "Released under the MIT License.", "MIT", "header", None),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def headers(spark):
    """Return scan results for each template formatted as a source comment, followed by a reworded MIT notice."""
    texts = [
        *(as_source_comment(template.text) for template in TEMPLATES),
        REWORDED_MIT_NOTICE,
    ]
    files_df = create_local_dataframe(
        spark, [(i, "x.c", text) for i, text in enumerate(texts)], FILE_SCHEMA
    )
    return sorted(scan_licenses(files_df).collect())


def test_every_template_is_recognised_inside_a_comment(headers):
    assert [row.license for row in headers[:-1]] == [
        template.license for template in TEMPLATES
    ]


def test_similarity_matches_tf_idf_cosine(headers):
    def count_terms(text):
        return Counter(re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower()))

    doc_freq = Counter(
        term for template in TEMPLATES for term in count_terms(template.text)
    )

    def to_unit_vector(text):
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    notice_vector = to_unit_vector(REWORDED_MIT_NOTICE)
    max_similarity = max(
        sum(
            notice_vector[term] * weight
            for term, weight in to_unit_vector(text).items()
        )
        for _, text in TEMPLATES
    )
    assert (headers[-1].license, headers[-1].similarity) == (
        "MIT",
        pytest.approx(max_similarity),
    ) and max_similarity < 0.95


def test_license_comes_from_header_or_falls_back_to_nearest_license_file(spark):
    skewed_cases = [
        (f"a/{i}.c", "x", "GPL-2.0", "inherited", "a/COPYING.txt") for i in range(50)
    ]
    cases = [*SOURCE_TREE_CASES, *SOURCE_TREE_CASES, *skewed_cases]
    files_df = with_clashing_columns(
        create_local_dataframe(
            spark, [(None, path, text) for path, text, *_ in cases], FILE_SCHEMA
        )
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            scan_licenses(files_df).drop("doc_id", "similarity"),
            [(path, *expected) for path, _, *expected in cases],
        )


def test_notice_is_recognised_within_surrounding_text(spark):
    # The copyright holders and their notices are fictional.
    notices = {
        "Copyright (c) 2020 Acme Inc. All rights reserved.": PROPRIETARY,
        "(c) 2020 Acme Widgets all rights reserved worldwide": PROPRIETARY,
        "// Copyright (c) 2020 Acme Inc. Licensed under the MIT License.": "MIT",
        "Photo by Jane Doe, licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Photo (licensed under CC BY-SA 4.0) taken near Oslo by Jane Doe": "CC-BY-SA-4.0",
        "Copyright 2020 Jane Doe, Acme Widgets, released under MIT license": "MIT",
        "Acme Widgets 2020, licensed under the GNU Lesser\n# General Public License version 2.1 since May": "LGPL-2.1",
        "Copyright (c) 2020 Acme Inc. All rights reserved.\nLicensed under the MIT License.": "MIT",
        "Copyright (c) 2020 Acme Inc. All rights reserved.\nThe terms are found in the LICENSE file.": "ISC",
        "Jane Doe says that the fishing boat is licensed under harbour rules.": "ISC",
    }
    rows = [
        (-1, "LICENSE", LONGEST_TEMPLATES["ISC"]),
        *((i, "x.c", text) for i, text in enumerate(notices)),
    ]
    _, *actual = sorted(
        scan_licenses(create_local_dataframe(spark, rows, FILE_SCHEMA)).collect()
    )
    assert [row.license for row in actual] == list(notices.values())
    assert all((row.origin == "inherited") == (row.license == "ISC") for row in actual)


def test_license_file_is_recognised_by_full_text(spark):
    texts = {name: text for name, _, text in FULL_TEXTS}
    # Synthetic AGPL text: the GPL wording under a different title.
    texts["AGPL-3.0"] = re.sub(
        r"(?i)GNU\s+General", "GNU Affero General", texts["GPL-3.0"]
    )
    rows = [
        (i, f"{i}/LICENSE", f"Copyright 2020 Nobody\n\n{text}")
        for i, text in enumerate(texts.values())
    ]
    assert [
        row.license
        for row in sorted(
            scan_licenses(create_local_dataframe(spark, rows, FILE_SCHEMA)).collect()
        )
    ] == list(texts)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_local_dataframe(spark, [], FILE_SCHEMA)).collect() == []


def test_rejects_template_without_legal_keywords(spark):
    with pytest.raises(ValueError, match="legal words"):
        scan_licenses(
            create_local_dataframe(spark, [], FILE_SCHEMA),
            templates=[LicenseTemplate("Own", "Do as you please.")],
        )

"""Tests for license scanning. All repositories, copyright holders and terms of use are fictional."""

import math
import random
import re
from collections import Counter

import pytest

from gigboard.llm.licenses import (
    UNRECOGNISED_LICENSE,
    load_built_in_templates,
    scan_licenses,
)
from tests.helpers import assert_same_rows, rows_of
from tests.llm.helpers import table

FILES_SCHEMA = "repo string, path string, text string"
MIT = "Released under the MIT licence."
GPL = "This work is licensed under the GNU General Public License, version 3."


def test_identifies_each_template_in_headers_and_license_files(spark):
    files = []
    for i, (name, text, _) in enumerate(
        rows_of(load_built_in_templates(spark).filter("NOT fallback"))
    ):
        notice = (
            f"Copyright (c) 2020 Lemon Falls Software\nAll rights reserved.\n\n{text}"
        )
        header = "".join(f"// {line}\n" for line in notice.splitlines())
        files += [
            (str(i), "main.c", f"{header}\nint main() {{}}", name),
            (str(i), "doc/COPYING.txt", notice, name),
        ]
    actual = scan_licenses(
        table(spark, f"{FILES_SCHEMA}, expected string", files)
    ).collect()
    assert [(row.path, row.license) for row in actual] == [
        (row.path, row.expected) for row in actual
    ]


def test_files_inherit_license_from_nearest_ancestor(spark):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "license file", "LICENSE"),
        ("a", "x.py", "print()", "MIT", "inherited", "LICENSE"),
        ("a", "/lib//deep/./x.py", None, "GPL-3.0", "inherited", "lib/Licence.md"),
        ("a", "lib/Licence.md", GPL, "GPL-3.0", "license file", "lib/Licence.md"),
        ("a", "lib/COPYING", "", UNRECOGNISED_LICENSE, "license file", "lib/COPYING"),
        (
            "a",
            "lib/own.py",
            "x = 1\n" * 300_000 + f"# {MIT}",
            "MIT",
            "header",
            "lib/own.py",
        ),
        (
            "a",
            "lib/comments.py",
            "# No licence is named.\n" * 50_000,
            "GPL-3.0",
            "inherited",
            "lib/Licence.md",
        ),
        ("a", "library/license.py", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "closed.txt",
            "All rights reserved.",
            "LicenseRef-All-Rights-Reserved",
            "header",
            "closed.txt",
        ),
        (
            "a",
            "odd/LICENSE",
            "Licensed under the Lemon Licence.",
            UNRECOGNISED_LICENSE,
            "license file",
            "odd/LICENSE",
        ),
        ("a", "odd/x.py", "", UNRECOGNISED_LICENSE, "inherited", "odd/LICENSE"),
        ("a", "odd/x.py", "", UNRECOGNISED_LICENSE, "inherited", "odd/LICENSE"),
        ("a", "odd/x.py", MIT, "MIT", "header", "odd/x.py"),
        ("b", "lib/x.py", "The club lost its licence in June.", None, None, None),
        ("a", None, None, None, None, None),
        (None, "LICENSE", MIT, "MIT", "license file", "LICENSE"),
        (None, "x.py", "", None, None, None),
    ]
    files_df = table(
        spark,
        f"{FILES_SCHEMA}, file int, License int",
        [(*case[:3], 7, 8) for case in cases],
    )
    assert_same_rows(
        scan_licenses(files_df).drop("similarity"),
        [(*case[:2], 7, *case[3:]) for case in cases],
    )


def test_declared_license_overrides_inherited_license(spark):
    notice = """Copyright (C) 2020 Lemon Falls Software

Gigs is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

Gigs is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with Gigs."""
    comment_styles = [
        "/*\n{}\n*/\nint x;",
        '"""\n{}\n"""\nx = 1',
        "'''{}'''",
        "<!--\n{}\n-->\n<p>",
    ]
    header_cases = {style.format(notice): "GPL-3.0" for style in comment_styles} | {
        comment_styles[0].format(notice).replace("\n", "\r\n"): "GPL-3.0",
        comment_styles[0].format(
            notice.replace("version 3", "version 1")
        ): UNRECOGNISED_LICENSE,
        "# Mozilla Public License Version 1.1": UNRECOGNISED_LICENSE,
        "// SPDX-License-Identifier: EPL-2.0\nint x;": UNRECOGNISED_LICENSE,
        "/* SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause */": UNRECOGNISED_LICENSE,
        "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: ISC": UNRECOGNISED_LICENSE,
        "<!-- SPDX-License-Identifier: GPL-2.0-or-later -->": "GPL-2.0",
        f"/* SPDX-License-Identifier: apache-2.0 */\n\n// Parts: {MIT}": "Apache-2.0",
        "int x;": "MIT",
    }
    title_cases = {
        "GNU GENERAL PUBLIC LICENSE\n  Version 1, February 1989\n\nPreamble": UNRECOGNISED_LICENSE,
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nPreamble": "LGPL-2.0",
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": "CC0-1.0",
    }
    files = [
        ("a", f"{n}.c", text, name)
        for n, (text, name) in enumerate(header_cases.items())
    ]
    files += [
        ("a", f"{n}/COPYING", text, name)
        for n, (text, name) in enumerate(title_cases.items())
    ]
    actual = scan_licenses(
        table(
            spark,
            f"{FILES_SCHEMA}, expected string",
            [("a", "LICENSE", MIT, "MIT"), *files],
        )
    ).collect()
    assert {row.path: row.license for row in actual} == {
        row.path: row.expected for row in actual
    }


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    template_texts = {
        "A": "license one one two",
        "B": "license two three",
        "C": "license one one two",
    }
    text = "license one x x"

    def tf_idf_vector(document: str) -> dict[str, float]:
        doc_freq = Counter(
            term
            for template in template_texts.values()
            for term in set(template.split())
        )
        idf = {term: 1 + math.log(4 / (1 + n)) for term, n in doc_freq.items()}
        return {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in Counter(document.split()).items()
        }

    x = tf_idf_vector(text)
    y = tf_idf_vector(template_texts["A"])
    cosine = (
        sum(x[term] * y.get(term, 0) for term in x)
        / math.hypot(*x.values())
        / math.hypot(*y.values())
    )
    templates_df = table(
        spark, "license string, text string, fallback boolean", template_texts.items()
    )
    (actual,) = scan_licenses(
        table(spark, FILES_SCHEMA, [("r", "f", text)]), templates_df, min_similarity=0.1
    ).collect()
    assert (actual.license, actual.similarity) == ("C", pytest.approx(cosine))


def test_perturbed_license_files_match_brute_force_scan(spark):
    def count_terms(text: str) -> Counter:
        normalised = re.sub(
            r"(?<=\d)\.0\b", "", text.lower().replace("licenc", "licens")
        )
        return Counter(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)*", normalised))

    templates = rows_of(load_built_in_templates(spark))
    rng = random.Random(0)
    doc_freq = Counter(
        term for _, template, _ in templates for term in count_terms(template)
    )
    idf = {
        term: 1 + math.log((1 + len(templates)) / (1 + n))
        for term, n in doc_freq.items()
    }

    def cosine_similarity(*texts: str) -> float:
        x, y = (
            {
                term: (1 + math.log(n)) * idf.get(term, 1)
                for term, n in count_terms(text).items()
            }
            for text in texts
        )
        return round(
            sum(x[term] * y.get(term, 0) for term in x)
            / math.hypot(*x.values())
            / math.hypot(*y.values()),
            9,
        )

    def find_matches(text: str):
        for name, template, fallback in templates:
            version = name.rpartition("-")[2].removesuffix(".0")
            is_versioned = version.replace(".", "").isdigit() and version in template
            for passage in (text, *text.split("\n\n")):
                if (similarity := cosine_similarity(passage, template)) >= 0.8:
                    version_matches = not is_versioned or version in count_terms(
                        passage
                    )
                    yield not fallback, version_matches, similarity, (
                        name if version_matches else UNRECOGNISED_LICENSE
                    )

    def perturb(template: str, noise_rate: float) -> str:
        words = (
            (
                rng.choice(["lemon", "7", "software"])
                if rng.random() < noise_rate
                else word
            )
            for word in template.split()
        )
        return "Copyright Lemon Falls Software\n\n" + " ".join(words)

    texts = [
        perturb(template, noise_rate)
        for _, template, _ in templates
        for noise_rate in (0.05, 0.15, 0.4)
    ]
    actual = scan_licenses(
        table(
            spark,
            FILES_SCHEMA,
            [(str(n), "LICENSE", text) for n, text in enumerate(texts)],
        )
    ).collect()
    for row in actual:
        *_, similarity, name = max(
            find_matches(texts[int(row.repo)]), default=(None, UNRECOGNISED_LICENSE)
        )
        assert (row.license, row.similarity) == (name, pytest.approx(similarity))
    assert (
        len(actual) == len(texts)
        and 10
        < sum(row.license == UNRECOGNISED_LICENSE for row in actual)
        < len(texts) - 10
    )


def test_empty_table(spark):
    assert scan_licenses(table(spark, FILES_SCHEMA, [])).isEmpty()

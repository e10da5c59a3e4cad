"""Tests for license detection, using a pure-Python cosine similarity reference and synthetic file trees."""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import PurePosixPath

import pytest
from pyspark.sql.functions import array, concat, lit, regexp_extract_all, split, when

from tabwright.llm import licenses
from tabwright.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from tabwright.llm.licenses import (
    UNKNOWN_LICENSE,
    find_closest_templates,
    scan_licenses,
)
from tests.llm.support import (
    collect_multiset,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FILE_SCHEMA = "doc_id BIGINT, repo STRING, path STRING, text STRING"
TEMPLATE_SCHEMA = "license STRING, text STRING"
LICENSE_REFERENCE = "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."


@pytest.fixture(scope="module")
def standard(spark):
    return build_standard_templates(spark).collect()


@pytest.fixture(scope="module")
def wording(standard):
    def format_license_text(license_id, line_prefix=""):
        longest = max((text for name, text in standard if name == license_id), key=len)
        return textwrap.indent(textwrap.fill(" ".join(longest.split())), line_prefix)

    return format_license_text


def count_terms(text):
    words = [
        word
        for word in re.findall(r"[a-z]+", text.lower())
        if word not in ("the", "a", "an")
    ]
    return Counter(
        words + [f"{first} {second}" for first, second in zip(words, words[1:])]
    )


def test_cosine_similarity_matches_reference(spark):
    templates = [
        ("A", "use it freely and share it"),
        ("B", "do not share it"),
        ("C", "ask the owner"),
    ]
    texts = [
        "Share it, share it freely!",
        "do not ask an owner",
        "ask the owner",
        "nothing in common",
    ]

    def compute_tfidf(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates)
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (math.log(4 / (doc_freq[t] + 1)) + 1)
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        vector = compute_tfidf(text)
        return max(
            (
                sum(vector.get(t, 0) * w for t, w in compute_tfidf(template).items()),
                name,
            )
            for name, template in templates
        )

    passages_df = table(spark, enumerate(texts), "digest INT, text STRING")
    matches_df = find_closest_templates(
        passages_df,
        table(spark, [*templates, templates[0], ("D", None)], TEMPLATE_SCHEMA),
    )
    assert {
        row.digest: (pytest.approx(row.similarity), row.license)
        for row in matches_df.collect()
    } == {i: find_best_match(text) for i, text in enumerate(texts[:3])}
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )


def test_inline_notice_takes_precedence_over_nearest_license_file(
    spark, wording, either_plan
):
    code = "\n".join(random_text(i, 6) for i in range(50))
    copyright_notice = "Copyright 2001 Nobody. All rights reserved."
    tree = {
        "LICENSE": (
            f"MIT License\n\n{copyright_notice}\n\n{wording('MIT')}\n\n{code}",
            "MIT",
            "LICENSE",
        ),
        "main.py": (code, "MIT", "LICENSE"),
        "./src//deep/er/x.py": (None, "MIT", "LICENSE"),
        "src/own.py": (f"{wording('GPL-3.0', '# ')}\n{code}", "GPL-3.0", "src/own.py"),
        "src/own.c": (
            f"/* {copyright_notice}\n{wording('BSD-3-Clause', ' * ')} */\n{code}",
            "BSD-3-Clause",
            "src/own.c",
        ),
        "src/late.md": (
            f"{random_text(0, 50_000)}\nLicenced under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "src/late.md",
        ),
        "src/tag.js": (
            f"// SPDX-License-Identifier: LGPL-2.1\n{code}",
            "LGPL-2.1",
            "src/tag.js",
        ),
        "src/reserved.go": (
            f"// {copyright_notice}\n// {LICENSE_REFERENCE}\n{code}",
            "MIT",
            "LICENSE",
        ),
        "lib/vendor/closed.txt": (
            f"{code}\n{copyright_notice}",
            ALL_RIGHTS_RESERVED,
            "lib/vendor/closed.txt",
        ),
        "src/license_check.py": (code, "MIT", "LICENSE"),
        "src/copyright-footer.js": (code, "MIT", "LICENSE"),
        "src/busl.go": (
            f"// {copyright_notice}\n// SPDX-License-Identifier: BUSL-1.1\n{code}",
            UNKNOWN_LICENSE,
            "src/busl.go",
        ),
        "src/elastic.c": (
            f"/* Licensed under the Elastic License 2.0. */\n{code}",
            UNKNOWN_LICENSE,
            "src/elastic.c",
        ),
        "lib/gem/MIT-LICENSE": (wording("MIT"), "MIT", "lib/gem/MIT-LICENSE"),
        "lib/gem/e.rb": (code, "MIT", "lib/gem/MIT-LICENSE"),
        "crate/LICENSE.APACHE": (
            wording("Apache-2.0"),
            "Apache-2.0",
            "crate/LICENSE.APACHE",
        ),
        "crate/f.rs": (code, "Apache-2.0", "crate/LICENSE.APACHE"),
        "src/license.py": (
            "You need a license to fish here, and permission to camp.",
            "MIT",
            "LICENSE",
        ),
        "lib/COPYING.txt": (wording("Apache-2.0"), "Apache-2.0", "lib/COPYING.txt"),
        "lib/LICENSE": ("", "Apache-2.0", "lib/COPYING.txt"),
        "lib/a/b.py": ("", "Apache-2.0", "lib/COPYING.txt"),
        "library/c.py": (code, "MIT", "LICENSE"),
        "lib/vendor/LICENSE": (
            "Our own license: ask us first.",
            UNKNOWN_LICENSE,
            "lib/vendor/LICENSE",
        ),
        "lib/vendor/d.py": (code, UNKNOWN_LICENSE, "lib/vendor/LICENSE"),
        None: (code, None, None),
    }
    rows = [
        (1, repo, path, text)
        for repo in ("one", "one", None)
        for path, (text, _, _) in tree.items()
    ]
    files_df = with_conflicting_columns(
        table(spark, [*rows, (None, "other", "lib/a/b.py", code)], FILE_SCHEMA)
    )
    expected = Counter((repo, path, *tree[path][1:]) for _, repo, path, _ in rows)
    expected["other", "lib/a/b.py", None, None] = 1
    assert (
        collect_multiset(
            scan_licenses(files_df).select("repo", "path", "license", "license_path")
        )
        == expected
    )


def test_license_inheritance_matches_reference_on_random_trees(spark):
    license_by_text = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "SPDX-License-Identifier: SSPL-1.0": UNKNOWN_LICENSE,
        "Licensed under SSPL.": UNKNOWN_LICENSE,
        "Distributed under the terms of the Made Up Source License.": UNKNOWN_LICENSE,
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Licensed under the terms in the LICENSE file.": None,
        LICENSE_REFERENCE: None,
        random_text(1, 30): None,
    }
    license_files = [
        "LICENSE",
        "licence.md",
        "COPYING.LESSER",
        "mit-license.txt",
        "LICENSE-Elastic-2.0",
        "UNLICENSE",
    ]
    regular_files = [
        "a.py",
        "license.py",
        "license_check",
        "LICENSE.c",
        "copyright-policy.md",
        "drivers-license.txt",
    ]
    rng, files, expected = random.Random(2), {}, {}
    for _ in range(3000):
        directory = PurePosixPath(*rng.choices("ab", k=rng.randrange(4)))
        repo, name = str(rng.randrange(60)), rng.choice(regular_files)
        if rng.random() < 0.12 and not any(
            (repo, directory / license_file) in files for license_file in license_files
        ):
            name = rng.choice(license_files)
        files[repo, directory / name] = rng.choice(list(license_by_text))
    for (repo, path), text in files.items():
        candidate_paths = (
            directory / name for directory in path.parents for name in license_files
        )
        nearest = next(
            (file for file in candidate_paths if (repo, file) in files), None
        )
        declared = license_by_text[text]
        inherited = nearest and (
            license_by_text[files[repo, nearest]] or UNKNOWN_LICENSE
        )
        inherits = declared is None or (
            declared == ALL_RIGHTS_RESERVED
            and inherited not in (None, UNKNOWN_LICENSE, declared)
        )
        expected[
            repo,
            str(path),
            *(
                (inherited, nearest and str(nearest))
                if inherits
                else (declared, str(path))
            ),
        ] = 1
    scanned_df = scan_licenses(
        table(
            spark,
            [(1, repo, str(path), text) for (repo, path), text in files.items()],
            FILE_SCHEMA,
        )
    )
    assert (
        collect_multiset(scanned_df.select("repo", "path", "license", "license_path"))
        == expected
    )


def test_detects_every_template_and_breaks_ties_by_name(spark, standard):
    templates = [
        *standard,
        ("Twin-B", "A twin license of ours"),
        ("Twin-A", "A twin license of ours"),
    ]
    files_df = table(
        spark,
        [(i, "repo", f"{i}.txt", text) for i, (_, text) in enumerate(templates)],
        FILE_SCHEMA,
    )
    rows = (
        scan_licenses(files_df, table(spark, templates, TEMPLATE_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in rows] == [name for name, _ in standard] + [
        "Twin-A"
    ] * 2


def test_detects_custom_template_without_license_keywords(spark):
    files_df = table(spark, [(1, "repo", "a.txt", "Do as you please")], FILE_SCHEMA)
    assert (
        scan_licenses(
            files_df, table(spark, [("Odd", "Do as you please")], TEMPLATE_SCHEMA)
        )
        .first()
        .license
        == "Odd"
    )


def test_detects_notices_that_only_name_the_license(spark, wording):
    tree = {
        "LICENSE": (wording("MIT"), "MIT"),
        "a.md": (
            f"{random_text(1, 50)}\nAvailable under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
        "b.py": (f"# Published under the GNU GPL v3.\n{random_text(2, 50)}", "GPL-3.0"),
        "c.md": ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
        "d.md": (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        "lib/LICENSE": ("GNU GPL v3", "GPL-3.0"),
        "lib/e.py": (random_text(3, 50), "GPL-3.0"),
    }
    files_df = table(
        spark,
        [(1, "repo", path, text) for path, (text, _) in tree.items()],
        FILE_SCHEMA,
    )
    actual = dict(scan_licenses(files_df).select("path", "license").collect())
    assert actual == {path: name for path, (_, name) in tree.items()}


@pytest.mark.parametrize("min_similarity", [0.3, 0.6])
def test_scan_matches_exhaustive_passage_scoring(
    spark, standard, monkeypatch, min_similarity
):
    rng = random.Random(5)

    def random_fragment():
        # Build a synthetic notice from a template excerpt, optionally adding random words and comment markers.
        words = rng.choice(standard).text.split()
        words = words[rng.randrange(len(words)) :][: rng.choice([1, 2, 4, 40])]
        words += rng.choice([[], [random_text(rng.random(), 2)]])
        return " ".join(words) + rng.choice(
            [" ", ". ", "\n", "\n\n", "\n# ", "\n#\n# ", " /* ", " */ "]
        )

    def extract_all_passages(text, is_license_file, _):
        splits = [
            split(text, licenses._SENTENCE_BREAK_PATTERN),
            split(text, licenses._PARAGRAPH_BREAK_PATTERN),
        ]
        comments = regexp_extract_all(text, lit(licenses._COMMENT_PATTERN), 0)
        return concat(*splits, comments, array(when(is_license_file, text)))

    texts = [
        "".join(random_fragment() for _ in range(rng.randint(1, 4)))
        for _ in range(1000)
    ]
    files_df = table(
        spark,
        [
            (i, str(i), rng.choice(["LICENSE", "a.c"]), text)
            for i, text in enumerate(texts)
        ],
        FILE_SCHEMA,
    )
    actual = collect_multiset(scan_licenses(files_df, min_similarity=min_similarity))
    monkeypatch.setattr(licenses, "_passages", extract_all_passages)
    assert actual == collect_multiset(
        scan_licenses(files_df, min_similarity=min_similarity)
    )


def test_handles_empty_input(spark):
    assert scan_licenses(table(spark, [], FILE_SCHEMA)).isEmpty()

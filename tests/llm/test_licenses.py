"""Tests that the license scan matches a brute-force comparison of passages and templates."""

import random
import re
from itertools import groupby
from pathlib import Path
from zlib import crc32

import pytest

from milepost.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from milepost.llm.licenses import build_bigram_filter, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tests.results import to_row_counts, rows

RNG = random.Random(12)


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]
TABLE = build_bigram_filter(
    {" ".join(bigram) for _, bigram_set in TEMPLATE_BIGRAMS for bigram in bigram_set}
)


def extract_candidate_passages(lines):
    def passes_bigram_filter(line):
        hits = [
            TABLE[crc32(" ".join(bigram).encode()) % len(TABLE)]
            for bigram in bigrams(line)
        ]
        return 2 * sum(hits) >= len(hits)

    return [
        " ".join(group)
        for is_candidate, group in groupby(lines, passes_bigram_filter)
        if is_candidate
    ]


def brute_force_license_match(text, percent):
    lines, matches = text.split("\n"), []
    segments = [*re.split(r"\n[ \t\r]*\n", text), *re.split(r"[.!?] |\n", text)]
    for passage in map(
        bigrams, [text, *segments, *lines, *extract_candidate_passages(lines)]
    ):
        candidates = [
            (
                -2 * len(passage & template) / (len(passage) + len(template)),
                name,
                len(passage & template),
            )
            for name, template in TEMPLATE_BIGRAMS
            if 200 * len(passage & template) >= percent * (len(passage) + len(template))
        ]
        matches += sorted(candidates)[:1]
    if not matches:
        return None, None, ()
    negated_score, name, _ = min(matches, key=lambda match: (-match[2], match))
    return (
        name,
        round(-negated_score, 9),
        tuple(sorted({name for _, name, _ in matches})),
    )


@pytest.mark.parametrize("percent", [80, 45])
def test_pruning_preserves_all_matches(spark, percent):
    texts = []
    for _, template_text in TEMPLATES:
        # Drop random words from each template so scores fall on both sides of the threshold.
        drop_rate = RNG.choice([0.03, 0.1, 0.25])
        sampled_words = [
            word for word in template_text.split(" ") if RNG.random() > drop_rate
        ]
        parts = [
            random_text(RNG, RNG.randrange(4)),
            " ".join(sampled_words),
            random_text(RNG, RNG.randrange(30)),
        ]
        texts.append(RNG.choice([" ", "\n", "\n\n"]).join(parts))
    doc_rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, *brute_force_license_match(text or "", percent))
        for doc_id, text in doc_rows
    ]
    assert 40 < sum(row[1] is not None for row in expected) < len(texts)
    assert rows(
        scan_licenses(make_documents(spark, doc_rows), percent=percent)
    ) == to_row_counts(*expected)


def test_detects_licenses_in_files_headers_and_lines(spark):
    header = "\n".join(
        f"# {line}" for line in LICENSE_TEXTS["Apache-2.0"].strip().splitlines()
    )
    filler = "\n".join(random_text(RNG, 20) for _ in range(5000))
    cases = {
        f"Copyright 2020 Nobody\n\n{LICENSE_TEXTS['BSD-3-Clause'].upper()}": (
            "BSD-3-Clause",
        ),
        f"{header}\n\n{filler}": ("Apache-2.0",),
        f"{filler}\nReleased under the MIT licence!": ("MIT",),
        "Licensed under CC BY-NC 4.0.\r\nAll rights reserved": (
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ),
        "She studied at MIT, and lost her driving license under the bridge.": (),
    }
    result_df = scan_licenses(make_documents(spark, list(enumerate(cases))))
    assert rows(result_df, "doc_id", "licenses") == to_row_counts(
        *enumerate(cases.values())
    )


def test_detects_multi_paragraph_licenses_in_longer_texts(spark):
    filler = "\n".join(random_text(RNG, 20) for _ in range(100))
    mit = LICENSE_TEXTS["MIT"].replace(":\n", ":\n\n").replace(".\n", ".\n\n")
    comment = "\r\n *\r\n".join(
        f" * {line}" for line in LICENSE_TEXTS["Apache-2.0"].splitlines()
    )
    cases = {
        f"{filler}\nCopyright 2020 Nobody\n{mit}{filler}": ("MIT",),
        f"/*{comment}\r\n */\r\n{filler}": ("Apache-2.0",),
        f"{mit}{filler}\n{comment}": ("Apache-2.0", "MIT"),
        f"\n{filler}\n".join(LICENSE_TEXTS["MIT"].splitlines()): (),
    }
    result_df = scan_licenses(make_documents(spark, list(enumerate(cases))))
    assert rows(result_df, "doc_id", "licenses") == to_row_counts(
        *enumerate(cases.values())
    )


def test_handles_custom_templates_ties_and_empty_input(spark):
    templates = [("b", "use it freely"), ("a", "Use it, freely."), ("c", "word")]
    result_df = scan_licenses(
        make_documents(spark, [(1, "use it freely"), (2, "word")]), templates
    )
    assert rows(result_df) == to_row_counts((1, "a", 1.0, ("a",)), (2, None, None, ()))
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_detects_real_world_license_notices(spark):
    header = (
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU {} General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n"
        "# (at your option) any later version.\n\nimport os"
    )
    cases = {
        "This project is licensed under the MIT License.": "MIT",
        "Copyright 2020 Acme Inc. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "It is small and fast. Released under the MIT License. Patches are welcome.": "MIT",
        header.format("Affero"): "AGPL-3.0",
        header.format("Lesser"): "LGPL-3.0",
        "These photos are licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    }
    result_df = scan_licenses(make_documents(spark, list(enumerate(cases))))
    assert rows(result_df, "doc_id", "license") == to_row_counts(
        *enumerate(cases.values())
    )


SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_detects_full_license_files_with_and_without_appendices(spark):
    spdx_ids = {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    spdx_ids |= {
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.3", "LGPL-2.1", "MPL-2.0")
    }
    full_texts = [(SYSTEM_LICENSES_DIR / name).read_text() for name in spdx_ids]
    terms = [text.partition("END OF TERMS AND CONDITIONS")[0] for text in full_texts]
    result_df = scan_licenses(
        make_documents(spark, list(enumerate(full_texts + terms)))
    )
    assert rows(result_df, "doc_id", "license") == to_row_counts(
        *enumerate([*spdx_ids.values()] * 2)
    )

"""Directory fixtures for the sample, edge-case and empty corpora."""

from __future__ import annotations

import os

import pytest

from tests.llm.corpora import TextGenerator, make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def small_corpus(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    rows = make_edge_case_rows()
    words = rows[0][1].split()
    long_text = f"{TextGenerator(2).text(2500)} {rows[5][1]}"
    benchmark = [
        (10, " ".join(words[5:30])),
        (9, "unrelated start, " + " ".join(words[20:45]).upper()),
        (9, "One!"),
        (2, "la " * 20),
        (2, "la " * 20),
        (None, " ".join(words[100:120])),
        (3, None),
        (4, " ... "),
    ]
    labels = [
        (3, 1),
        (3, 1),
        (4, 0),
        (4, 1),
        (9, 0),
        (13, 1),
        (15, None),
        (None, 1),
        (999, 0),
    ]
    corpus_dir = tmp_path_factory.mktemp("awkward")
    return write_corpus(corpus_dir, [*rows, (100, long_text)], benchmark, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["small_corpus", "awkward_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)

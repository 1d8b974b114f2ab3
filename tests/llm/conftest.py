from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpus import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        *((n, 1) for n in range(20)),
        (0, 1),
        (109, 0),
        (105, None),
        (None, 1),
        (404, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        documents=make_edge_case_documents(),
        labels=labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(scope="session")
def sample_corpus(data_root: Path) -> str:
    return str(data_root / "sf0.01")

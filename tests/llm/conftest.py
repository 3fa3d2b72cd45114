"""Fixtures for the corpus operator tests."""

import pytest

from clientela.llm.encoding import resolve_tokenizer_path
from clientela.llm.jobs import TOKENIZER_FILE
from clientela.llm.tiles import deal_into_tiles


@pytest.fixture(scope="session")
def corpus_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture
def tile_rows(monkeypatch):
    """Return a function that spies on a module's ``deal_into_tiles`` and lists the output row count of each call."""

    def install_spy(module):
        row_counts = []

        def spy(members, tile_size):
            tiles_df = deal_into_tiles(members, tile_size)
            row_counts.append(tiles_df.count())
            return tiles_df

        monkeypatch.setattr(module, "deal_into_tiles", spy)
        return row_counts

    return install_spy

"""Test separator-based token counts against the document lengths written to the files."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from corate.llm.queries import END_OF_TEXT, flat_token_counts
from corate.llm.token_files import count_tokens
from tests.llm.support import read_table_rows
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "token_bytes, separator, block_tokens",
    [(2, 0x0101, 1), (2, 0, 7), (4, 100_257, 1 << 20)],
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, separator, block_tokens
):
    # Adjacent filler tokens contain the bytes of the first two separators at unaligned offsets.
    filler = np.array([0x0100, 0x0001])
    files = {
        "a b%.bin": ([0, 0, 6, 13, 1, 150, 0, 7], True),
        "nested/open.bin": ([3, 40], False),
        "one.bin": ([25], False),
        "empty.bin": ([], True),
    }
    (tmp_path / "nested").mkdir()
    expected = []
    for name, (lengths, is_terminated) in files.items():
        tokens = [
            token for n in lengths for token in [*np.resize(filler, n), separator]
        ]
        content = np.array(
            tokens if is_terminated else tokens[:-1], f"<u{token_bytes}"
        ).tobytes()
        # Append a trailing byte to simulate corruption.
        (tmp_path / name).write_bytes(content + b"\x01")
        for n, length in enumerate(lengths):
            expected.append(
                (n, sum(lengths[:n]) + n, length, is_terminated or n < len(lengths) - 1)
            )

    actual = collect_sorted_rows(
        count_tokens(spark, str(tmp_path), separator, token_bytes, block_tokens)
    )
    assert [row[1:] for row in actual] == expected
    assert len({row[0] for row in actual}) == 3


def test_query_matches_tokenized_sample_lengths(spark, sample_dir, tmp_path):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = read_table_rows(sample_dir, "documents", "text")
    encoded = [tokenizer.encode(text).ids for (text,) in texts]
    tokens = np.concatenate([[*ids, END_OF_TEXT] for ids in encoded])
    tokens.astype("<u2").tofile(tmp_path / "a.bin")
    counts_df = flat_token_counts(spark, str(tmp_path)).select("ordinal", "n_tokens")
    assert collect_sorted_rows(counts_df) == list(enumerate(map(len, encoded)))


def test_handles_empty_directory_and_rejects_out_of_range_separator(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 0).count() == 0
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(spark, str(tmp_path), 70_000)

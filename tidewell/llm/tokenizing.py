"""Tokenization with the tokenizers library, cached to avoid re-encoding repeated words.

A byte-level BPE tokenizer never merges across certain boundaries, such as the end of a word. Texts are split at those
boundaries, each distinct piece is encoded once and cached, and the ids are reassembled. The result is identical to
encoding the whole text. For any other kind of tokenizer, texts are not split.
"""

import json
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidewell.llm.arrays import lengths_to_offsets

# Size limits for the per-worker cache.
MEMO_PIECES = 1_000_000
MEMO_PIECE_BYTES = 32

_IDS = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 512
# Concatenated pieces that match this pattern always have a token boundary between them.
_WORD = r"(?s)^[ \n].*(?:[!-~]|[\xc3-\xdf].)$"


def token_widths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if encoding in pieces could differ from encoding whole texts."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    no_dropout_or_affixes = not any(
        map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
    )
    covers_all_bytes = model["type"] == "BPE" and set(ByteLevel.alphabet()) <= set(
        model["vocab"]
    )
    added_tokens_intact = all(
        len(_pretokenize([token["content"].encode()])[0]) == 1
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in added_tokens
    )
    if (
        not (
            is_byte_level
            and no_dropout_or_affixes
            and covers_all_bytes
            and added_tokens_intact
        )
        or config["normalizer"]
    ):
        return None
    widths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    widths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([widths.get(token_id, 0) for token_id in range(max(widths) + 1)])


def encode(
    texts: Sequence[bytes],
    tokenizer: Tokenizer,
    widths: np.ndarray | None,
    cache: dict[str, pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode valid UTF-8 texts and return a flat array of token ids with per-text offsets.

    ``cache`` starts empty, and keeps the most recently used ``pieces`` and their ``ids`` between calls.
    """
    pieces, text_offsets = (
        (pa.array(texts, pa.large_binary()), np.arange(len(texts) + 1))
        if widths is None
        else _pretokenize(texts)
    )
    dict_encoded = pieces.dictionary_encode()
    unique_pieces = dict_encoded.dictionary
    cached_pieces = cache.get("pieces", unique_pieces[:0])
    cached_ids = cache.get("ids", pa.array([], _IDS))
    hit_indices = pc.index_in(cached_pieces, unique_pieces)

    miss_indices = np.delete(np.arange(len(unique_pieces)), hit_indices.drop_null())
    is_word = pc.match_substring_regex(
        unique_pieces.take(miss_indices), _WORD
    ).to_numpy(False) & (widths is not None)
    word_indices = miss_indices[is_word]
    non_word_indices = miss_indices[~is_word]
    non_word_ids = pa.array(
        [
            _encode_text(text, tokenizer)
            for text in unique_pieces.take(non_word_indices).to_pylist()
        ],
        _IDS,
    )
    word_id_batches = _encode_words(unique_pieces.take(word_indices), tokenizer, widths)
    ids_by_piece = pa.concat_arrays(
        [cached_ids.filter(hit_indices.is_valid()), non_word_ids, *word_id_batches]
    )
    ids_by_piece = ids_by_piece.take(
        np.argsort(
            np.concatenate([hit_indices.drop_null(), non_word_indices, word_indices])
        )
    )

    is_cacheable = pc.binary_length(unique_pieces).to_numpy() <= MEMO_PIECE_BYTES
    for key, current, cached in (
        ("pieces", unique_pieces, cached_pieces),
        ("ids", ids_by_piece, cached_ids),
    ):
        cache[key] = pa.concat_arrays(
            [current.filter(is_cacheable), cached.filter(hit_indices.is_null())]
        )[:MEMO_PIECES]
    token_ids = ids_by_piece.take(dict_encoded.indices)
    return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[text_offsets]


def _encode_text(text: bytes, tokenizer: Tokenizer) -> list[int]:
    # The fast batch API skips offset tracking, and a batch of one keeps the work on the task's own core.
    return tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, widths: np.ndarray
) -> Iterator[pa.Array]:
    """Encode words in concatenated batches, then split the ids back into words using the token byte lengths."""
    for batch in (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words), _WORDS_PER_CALL)
    ):
        ids = np.array(
            _encode_text(b"".join(batch.to_numpy(False)), tokenizer), np.uint32
        )
        offsets = np.searchsorted(
            lengths_to_offsets(widths[ids]),
            lengths_to_offsets(pc.binary_length(batch).to_numpy()),
        )
        yield pa.LargeListArray.from_arrays(offsets, ids)


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_LETTERS = _byte_mask(string.ascii_letters)
_VISIBLE = _byte_mask(string.ascii_letters + string.digits + string.punctuation)


def _pretokenize(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them with the index of each text's first piece.

    Splits occur before a space or line feed that follows non-whitespace, and before a comma or full stop that follows a
    letter. Only ASCII and the two-byte characters from U+00C0 on, none of which is whitespace, are considered.
    """
    data = np.frombuffer(b"".join([b"  ", *texts]), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in texts]) + 2
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    punctuation_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = _VISIBLE[data[space_offsets - 1]] | (
        (data[space_offsets - 2] >= 0xC3) & (data[space_offsets - 2] <= 0xDF)
    )
    is_boundary[punctuation_offsets] = _LETTERS[data[punctuation_offsets - 1]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pieces, np.searchsorted(boundaries, text_offsets)

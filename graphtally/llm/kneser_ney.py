"""Interpolated Kneser-Ney models of character four-grams (Chen and Goodman, 1999), stored in sorted hash arrays.

Each n-gram is packed into an integer with 16 bits per character and the predicted character in the highest bits.
Dropping the lowest character gives the lower-order n-gram, and dropping the highest gives the context.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphtally.llm.arrays import (
    RaggedArray,
    from_binary,
    lookup,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

NGRAM_ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800


def _char_to_symbol(character: str) -> int:
    """Lowercase letters and marks, and map all else to a space. Codes beyond 16 bits hash into the surrogate range."""
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point >> SYMBOL_BITS == 0
        else _FIRST_SURROGATE + code_point % _SURROGATES
    )


def extract_char_ngrams(texts: pa.Array) -> RaggedArray:
    """Return the four-grams ending at each letter and word end of each text. Texts without letters have none."""
    code_points = np.frombuffer(
        from_binary(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    symbol_table = np.zeros(distinct_code_points.max(initial=0) + 1, "<u2")
    symbol_table[distinct_code_points] = [
        _char_to_symbol(chr(code_point)) for code_point in distinct_code_points
    ]

    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    symbols = np.insert(symbol_table.take(code_points), offsets[1:], _SPACE)
    redundant_spaces = np.flatnonzero(
        (symbols == _SPACE) & (np.roll(symbols, 1) == _SPACE)
    )
    offsets += np.arange(len(offsets))
    offsets -= np.searchsorted(redundant_spaces, offsets)

    padded = np.insert(
        np.delete(symbols, redundant_spaces),
        np.repeat(offsets, NGRAM_ORDER - 1),
        _SPACE,
    )
    ngrams = np.ndarray(len(padded) - NGRAM_ORDER + 1, "<u8", padded, strides=(2,))
    lengths = np.diff(offsets) * pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    return ngrams[
        concat_ranges(offsets[:-1] + (NGRAM_ORDER - 1) * np.arange(len(texts)), lengths)
    ], lengths_to_offsets(lengths)


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)


@dataclass(frozen=True)
class _HashArray:
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_HashArray":
        hashes = mix64(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``), keyed by order."""

    shares: dict[int, _HashArray]
    leftovers: dict[int, _HashArray]

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> "CharacterModel":
        """Estimate a model from distinct four-grams and their counts. Lower orders use continuation counts.

        If ``keep_mask`` is given, the other four-grams are pruned and their probability mass goes to the backoff
        weights of their contexts. Discounts, context totals and lower orders always use the unpruned counts.
        """
        discounted_probs, backoff_weights = {}, {}
        for order in range(NGRAM_ORDER, 0, -1):
            n1 = np.count_nonzero(counts == 1) + 1
            n2 = np.count_nonzero(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            contexts, context_indices = np.unique(
                _context(ngrams, order), return_inverse=True
            )
            probs = (counts - discount) / np.bincount(context_indices, counts)[
                context_indices
            ]
            retained = (
                keep_mask
                if order == NGRAM_ORDER and keep_mask is not None
                else slice(None)
            )
            retained_mass = np.bincount(
                context_indices[retained], probs[retained], len(contexts)
            )
            discounted_probs[order] = _HashArray.of(ngrams[retained], probs[retained])
            backoff_weights[order] = _HashArray.of(contexts, 1 - retained_mass)
            ngrams, counts = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
        return cls(discounted_probs, backoff_weights)


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each four-gram's last character given the preceding three."""
    keys_by_order = {}
    for order in range(1, NGRAM_ORDER + 1):
        suffixes = ngrams >> SYMBOL_BITS * (NGRAM_ORDER - order)
        keys_by_order[order] = [
            np.unique(mix64(keys), return_inverse=True)
            for keys in (suffixes, _context(suffixes, order))
        ]

    def lookup_values(
        table: _HashArray,
        hashes: np.ndarray,
        inverse_indices: np.ndarray,
        default: float,
    ) -> np.ndarray:
        return lookup(table.hashes, table.values, hashes, default)[inverse_indices]

    for model in models:
        probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (ngram_keys, context_keys) in keys_by_order.items():
            probs *= lookup_values(model.leftovers[order], *context_keys, default=1.0)
            probs += lookup_values(model.shares[order], *ngram_keys, default=0.0)
        yield probs


def cross_validated_entropy(
    ngrams: np.ndarray, counts: np.ndarray, num_folds: int
) -> float:
    """Estimate bits per character on unseen text by cross-validation, assigning occurrences to folds round-robin.

    The result is capped at the entropy of a uniform distribution over the observed characters, even for tiny samples.
    """
    cum_counts, total_bits = np.cumsum(counts), 0.0
    for fold in range(min(num_folds, cum_counts[-1])):
        held_out_counts = (cum_counts - 1 - fold) // num_folds - (
            cum_counts - counts - 1 - fold
        ) // num_folds
        train_counts = counts - held_out_counts
        model = CharacterModel.estimate(
            ngrams[train_counts > 0], train_counts[train_counts > 0]
        )
        total_bits -= held_out_counts @ np.log2(
            next(ngram_probabilities([model], ngrams))
        )
    return float(
        min(
            total_bits / cum_counts[-1],
            np.log2(len(np.unique(ngrams >> SYMBOL_BITS * (NGRAM_ORDER - 1)))),
        )
    )


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a texts-by-models matrix of bits per character, and the number of scored characters in each text."""
    ngrams, offsets = extract_char_ngrams(texts)
    dict_encoded = pa.array(ngrams).dictionary_encode()
    lengths = np.diff(offsets)
    indices = dict_encoded.indices.to_numpy().astype(np.intp)
    scored_rows = np.flatnonzero(lengths)
    entropies = np.zeros((len(texts), len(models)))
    for model_index, probs in enumerate(
        ngram_probabilities(models, dict_encoded.dictionary.to_numpy())
    ):
        entropies[scored_rows, model_index] = (
            np.add.reduceat(np.log2(probs)[indices], offsets[scored_rows])
            / -lengths[scored_rows]
        )
    return entropies, lengths

"""Token ids of whole texts by the ``tokenizers`` library, fast enough for large corpora.

A byte-level tokenizer never joins characters across the space after a word, so
the ids of a text are the ids of its words one after the other.  Arrow numbers
the distinct words of a batch, the library encodes each of them once, and numpy
lays their ids out in text order.  The result equals encoding every text on its
own, in a third of the time.  Words met before in the same worker keep their ids.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adpulse.llm.arrays import list_starts, spread

#: White space that another space follows: there a cut before the space would change the ids.
SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "
#: Words that the next space really ends.
NO_SPACE_AT_END = r"[^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]\z"
#: Words in one text for the library, and such texts in one call: enough to spread the call's cost, little memory.
WORDS_A_TEXT, TEXTS_A_CALL = 100, 200
#: Bytes of text to encode together. Words are remembered between batches, so small ones cost little time.
BATCH_BYTES = 4 << 20
#: Bytes of distinct words that a worker remembers with their ids before it starts afresh.
KNOWN_BYTES = 12 << 20


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text; ``path`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Read once where the job is planned (a few MB) and shipped with it, so
    executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class WordwiseEncoder:
    """Encodes Arrow arrays of texts from the ids of their distinct words.

    Subclasses say how to encode a list of texts, and whether a cut before a space
    that ends a word leaves the ids as they are.
    """

    by_word = True
    #: Texts that match this are encoded whole.
    whole = SPACE_RUN
    #: Words that followed a space, their ids, and where each word's begin and how many they are.
    words = pa.array([], type=pa.string())
    ids, begins, sizes = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each has."""
        raise NotImplementedError

    def _after_space(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words as they follow a space, and where each word's begin and how many they are."""
        ids, sizes = self._plain([" " + w for w in words.to_pylist()])
        return ids, np.cumsum(sizes) - sizes, sizes

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Places of distinct ``words`` among those remembered; encodes the new ones."""
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        if self.words.nbytes + new.nbytes > KNOWN_BYTES:
            new, places, kept = words, pa.nulls(len(words), pa.int32()), 0
        else:
            kept = len(self.words)
        ids, begins, sizes = self._after_space(new)
        self.begins = np.concatenate([self.begins[:kept], (begins + (len(self.ids) if kept else 0)).astype(np.int32)])
        self.sizes = np.concatenate([self.sizes[:kept], sizes.astype(np.int32)])
        self.ids = np.concatenate([self.ids, ids]) if kept else ids
        self.words = pa.concat_arrays([self.words[:kept], new])
        found = places.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        found[found < 0] = np.arange(kept, kept + len(new))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other (uint32), and where each text's ids start, with the total."""
        if not self.by_word or not len(texts):
            ids, sizes = self._plain(texts.to_pylist())
            return ids, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        whole = pc.match_substring_regex(texts, self.whole)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts, flat = list_starts(lists), lists.flatten()
        head_ids, head_sizes = self._plain(pc.if_else(whole, texts, flat.take(pa.array(starts[:-1]))).to_pylist())
        after = np.ones(len(flat), dtype=bool)
        after[starts[:-1]] = False
        coded = flat.filter(pa.array(after)).dictionary_encode()
        which = self._learn(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
        begins, sizes = np.empty(len(flat), dtype=np.int64), np.empty(len(flat), dtype=np.int64)
        begins[starts[:-1]], sizes[starts[:-1]] = len(self.ids) + np.cumsum(head_sizes) - head_sizes, head_sizes
        begins[after], sizes[after] = self.begins[which], self.sizes[which]
        return np.concatenate([self.ids, head_ids])[spread(begins, sizes)], np.concatenate([[0], np.cumsum(sizes)])[starts]


class TextEncoder(WordwiseEncoder):
    """Encodes with the ``tokenizers`` library; special tokens' strings are ordinary text."""

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.library.encode_special_tokens = True
        spec = json.loads(tokenizer)
        before = spec.get("pre_tokenizer") or {}
        self.by_word = (
            before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
            and spec.get("normalizer") is None
        )
        vocabulary = self.library.get_vocab()
        self.size = max(vocabulary.values()) + 1
        #: Ids whose token begins with a space: only the first of a word can.
        self.opens = np.zeros(self.size, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, dtype=np.uint32)], []
        for first in range(0, len(texts), TEXTS_A_CALL):
            for one in self.library.encode_batch_fast(texts[first : first + TEXTS_A_CALL], add_special_tokens=False):
                ids.append(np.array(one.ids, dtype=np.uint32))
                sizes.append(len(ids[-1]))
        return np.concatenate(ids), np.array(sizes, dtype=np.int64)

    def _after_space(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(words, NO_SPACE_AT_END).to_numpy(zero_copy_only=False)
        joined, apart = words.filter(pa.array(plain)).to_pylist(), words.filter(pa.array(~plain)).to_pylist()
        ids, _ = self._plain([" " + " ".join(joined[i : i + WORDS_A_TEXT]) for i in range(0, len(joined), WORDS_A_TEXT)])
        more, more_sizes = self._plain([" " + w for w in apart])
        begins, sizes = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        begins[plain] = np.flatnonzero(self.opens[ids])
        sizes[plain] = np.diff(np.append(begins[plain], len(ids)))
        begins[~plain], sizes[~plain] = len(ids) + np.cumsum(more_sizes) - more_sizes, more_sizes
        return np.concatenate([ids, more]), begins, sizes


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """This Python worker's encoder, kept for the tasks that follow."""
    return TextEncoder(tokenizer)

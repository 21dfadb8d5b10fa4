"""Batch byte-pair encoding of words using trie traversal.

Removing the last token of an encoding leaves the encoding of the remaining prefix (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023), so only the last token needs to be stored for each prefix. It is the unique
token that is a suffix of the prefix and is compatible with the preceding token, meaning no merge crosses their
boundary. The traversal computes it once per node, regardless of how many words share that node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

_NO_TOKEN = -1
_INFINITY = 1 << 62
_CACHE_SIZE = 1 << 17
_WORDS_PER_TRIE = 10_000
_TRIE_DEPTH = 64


class TrieEncoder:
    """BPE encoder for words in the vocabulary's alphabet. ``end_of_word_suffix`` is appended to the last character."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ):
        self._word_end = end_of_word_suffix
        self._lengths = {
            token: len(text.removesuffix(end_of_word_suffix))
            for text, token in vocabulary.items()
        }
        self._merge_ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # Map each reachable token to the (rank, left, right) of the merge that produces it.
        self._origins = {
            token: (-1, _NO_TOKEN, _NO_TOKEN)
            for token, length in self._lengths.items()
            if length == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            if all(part in self._origins for part in pair) and self._stay_apart(
                *pair, before=rank
            ):
                self._origins.setdefault(vocabulary[left + right], (rank, *pair))
        self._tokens = {
            text: token for text, token in vocabulary.items() if token in self._origins
        }
        self._token_starts = {
            text[:end]
            for text, token in self._tokens.items()
            for end in range(self._lengths[token])
        }
        self._may_follow = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._advance = lru_cache(_CACHE_SIZE)(self._read_symbol)

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Return the token ids of each word. Words are sorted and batched to share prefixes and keep tries small."""
        sorted_words, encodings = sorted(words), {}
        for start in range(0, len(sorted_words), _WORDS_PER_TRIE):
            self._walk(
                self._trie(sorted_words[start : start + _WORDS_PER_TRIE]), encodings
            )
        return encodings

    def _trie(self, words: Sequence[str]) -> dict:
        """Build a nested-dict trie with words as leaves. A leaf edge holds any symbols beyond the depth limit."""
        root: dict = {}
        for word in words:
            node = root
            depth = min(len(word) - 1, _TRIE_DEPTH)
            for character in word[:depth]:
                node = node.get(character) or node.setdefault(character, {})
            node[(*word[depth:-1], word[-1] + self._word_end)] = word
        return root

    def _walk(self, trie: dict, encodings: dict[str, tuple[int, ...]]) -> None:
        """Fill ``encodings`` by depth-first traversal. ``last_tokens[n]`` is the last token of the length-n prefix."""
        advance = self._advance
        is_compatible = self._may_follow
        lengths = self._lengths
        last_tokens = [_NO_TOKEN]
        stack = [("", iter(trie.items()))]
        while stack:
            state, children = stack[-1]
            for edge, child in children:
                next_state = state
                for symbol in edge:
                    next_state, candidates = advance(next_state, symbol)
                    for token, length in candidates:
                        if is_compatible(last_tokens[-length], token):
                            break
                    last_tokens.append(token)
                if isinstance(child, dict):
                    stack.append((next_state, iter(child.items())))
                    break
                tokens, depth = [], len(last_tokens) - 1
                while depth:
                    tokens.append(last_tokens[depth])
                    depth -= lengths[last_tokens[depth]]
                encodings[child] = tuple(tokens[::-1])
                del last_tokens[len(stack) :]
            else:
                last_tokens.pop()
                stack.pop()

    def _read_symbol(
        self, state: str, symbol: str
    ) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the next state (the longest suffix that is a token prefix) and the tokens ending at ``symbol``."""
        suffixes = [state[start:] + symbol for start in range(len(state) + 1)]
        tokens = [self._tokens[suffix] for suffix in suffixes if suffix in self._tokens]
        next_state = next(
            (suffix for suffix in suffixes if suffix in self._token_starts), ""
        )
        return next_state, tuple((token, self._lengths[token]) for token in tokens)

    def _stay_apart(self, left: int, right: int, before: int = _INFINITY) -> bool:
        """Check that no merge with rank less than ``before`` crosses the boundary as the two tokens are built.

        Merges are undone in reverse order. If the same merge applies at two positions, the leftmost takes priority.
        """
        while left != _NO_TOKEN and right != _NO_TOKEN:
            if self._merge_ranks.get((left, right), _INFINITY) < before:
                return False
            (left_rank, _, left_boundary), (right_rank, right_boundary, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, before = left_boundary, left_rank
            else:
                right, before = right_boundary, right_rank + 1
        return True

"""Encode and decode batches of texts using a byte-level BPE tokenizer file."""

import json
import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from dwellmark.llm.batches import sizes_to_offsets, dictionary_encode, group_sums
from dwellmark.llm.bpe_merges import Merges, byte_alphabet

# The split pattern of the ByteLevel pre-tokenizer, applied unless `use_regex` is disabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin letters, dashes, quotation marks and the euro sign are stable across Unicode versions and unchanged by NFC.
LATIN_RANGES = ((0, 0x24F), (0x2010, 0x2027), (0x20AC, 0x20AC))
NON_LATIN_PATTERN = (
    "[^"
    + "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in LATIN_RANGES)
    + "]"
)

COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class Codec:
    """A BPE encoder and decoder that matches the `tokenizers` library, without adding, skipping or padding tokens.

    Tokenizer files that specify anything other than byte-level BPE are rejected, because the output would differ.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.merges = Merges(
            model["vocab"], rules, model.get("end_of_word_suffix") or ""
        )
        self.splitter = WordSplitter(spec)

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_texts = pa.array(list(added_tokens), pa.large_string())
        self.added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()],
            pa.large_list(pa.int32()),
        )

        self.decodes_bytes = spec["decoder"] is not None
        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if self.decodes_bytes
                else token.encode()
            )
            for token, token_id in model["vocab"].items()
            if token not in added_tokens
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        self.spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        tokens, codes, bounds = self._encoded_words(texts)
        return group_sums(tokens.value_lengths().to_numpy()[codes], bounds)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        tokens, codes, bounds = self._encoded_words(texts)
        per_word = tokens.take(codes)
        return pa.ListArray.from_arrays(
            pa.array(per_word.offsets.to_numpy()[bounds], pa.int32()), per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        is_known = token_bytes.is_valid().to_numpy(zero_copy_only=False)
        bounds = sizes_to_offsets(is_known)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        separator = pa.scalar(b"" if self.decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, token_bytes.drop_null()), separator
        )
        if self.decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())

    def _encoded_words(
        self, texts: pa.Array
    ) -> tuple[pa.LargeListArray, np.ndarray, np.ndarray]:
        """Return the token ids of each distinct word, each word's index into them, and each text's word offsets."""
        words, bounds = self.splitter.split(texts)
        unique_words, codes = dictionary_encode(words)
        added_indices = (
            pc.index_in(unique_words, self.added_texts).fill_null(-1).to_numpy()
        )
        rows = np.where(
            added_indices < 0,
            np.arange(len(unique_words)),
            len(unique_words) + added_indices,
        )
        return (
            pa.concat_arrays([self.merges.encode(unique_words), self.added_ids]),
            rows[codes],
            bounds,
        )


class WordSplitter:
    """A pre-tokenizer that extracts added tokens, normalises the remaining text and splits it into words.

    Latin text is split in Python, which is several times faster. Other text falls back to the `tokenizers` normaliser
    and regex engine, because their Unicode tables differ from Python's.
    """

    def __init__(self, spec: Mapping):
        pattern = _word_pattern(spec["pre_tokenizer"])
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self.added = re.compile(f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})")
        self.pattern = _compile_latin_pattern(pattern)
        self.exact_pattern = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        minimal_spec = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "normalizer": spec["normalizer"],
        }
        self.normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(minimal_spec)
        ).normalizer

        steps = _get_stage_steps(spec["normalizer"], "normalizers")
        drops_spaces = self.pattern.findall(" a\n\n1\t! ") == ["a", "1", "!"]
        self.lowers = {"type": "Lowercase"} in steps
        self.knows_latin = all(
            step["type"] in ("NFC", "Lowercase")
            or (step == COLLAPSE_SPACES and drops_spaces)
            for step in steps
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and added tokens in order, and each text's offsets into it."""
        non_latin_mask = pc.match_substring_regex(texts, NON_LATIN_PATTERN).to_pylist()
        per_text = []
        for text, has_non_latin in zip(texts.to_pylist(), non_latin_mask):
            split = (
                self._latin_words
                if self.knows_latin and not has_non_latin
                else self._any_words
            )
            words = []
            for i, part in enumerate(self.added.split(text)):
                words += [part] if i % 2 else split(part)
            per_text.append(pa.array(words, pa.large_string()))
        return pa.concat_arrays(per_text), sizes_to_offsets(
            [len(words) for words in per_text]
        )

    def _latin_words(self, text: str) -> list[str]:
        return self.pattern.findall(text.lower() if self.lowers else text)

    def _any_words(self, text: str) -> list[str]:
        normalized = (
            text if self.normalizer is None else self.normalizer.normalize_str(text)
        )
        return [word for word, _ in self.exact_pattern.pre_tokenize_str(normalized)]


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile `pattern` with each character class expanded to its Latin members, which `re` matches by table lookup."""
    latin = "".join(
        chr(code_point)
        for first, last in LATIN_RANGES
        for code_point in range(first, last + 1)
    )
    # A few uppercase letters have lowercase forms outside these ranges.
    latin += latin.lower()

    def expand_class(character_class: re.Match) -> str:
        members = "".join(regex.findall(character_class[0], latin))
        return f"[{re.escape(members)}]" if members else r"[^\s\S]"

    return re.compile(
        re.sub(
            r"\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\[sSdDwW\[\\]", expand_class, pattern
        )
    )


def _get_stage_steps(stage: Mapping | None, steps_key: str) -> list[Mapping]:
    return stage.get(steps_key, [stage]) if stage else []


def _word_pattern(pre_tokenizer: Mapping | None) -> str:
    match _get_stage_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {pre_tokenizer}")


def _validate_tokenizer_spec(spec: Mapping) -> None:
    model = spec["model"]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    unsupported += [
        option
        for option in options
        if any(token[option] for token in spec["added_tokens"])
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"a {model['type']} model")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a {spec['decoder']['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses {', '.join(unsupported)}, which is not supported"
        )

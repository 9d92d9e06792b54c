"""Dense feature extraction for toxicity scoring."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellmark.llm.batches import sizes_to_offsets, dictionary_encode
from dwellmark.llm.words import Words

# English abusive words by category. Terms from other languages and communities are learned from the labels.
SEED_WORDS = {
    "insult": """bastard clown coward creep cretin degenerate disgusting dumb dumbass fool freak garbage idiot idiotic
        imbecile jerk liar loser moron pathetic scum scumbag stupid trash ugly useless vermin worthless""",
    "profanity": "arse ass asshole bitch bullshit crap cunt damn dick fuck fucker fucking piss prick shit slut whore",
    "threat": "choke destroy die hang hate hurt kill murder punch shoot stab strangle",
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself yourselves you're u ur du dich dir dein deine euch tu toi ton tes vous votre
tú usted ustedes vosotros"""

# Maps leetspeak characters to letters and removes separators inserted to obfuscate a word.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!|", "oieastasil", ".-_*#")

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
OBFUSCATION_PATTERN = r"\pL[0-9@$!|.*#_]+\pL|\pL-\pL-|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)

# Prefix length for stemming. Inflected forms share a prefix, which is learned as a separate term.
STEM_LETTERS = 4

# Minimum strength per tier. A learned term's strength is a lower bound on the toxic fraction of texts containing it.
STRENGTH_TIERS = {"weak": 0.3, "medium": 0.5, "strong": 0.7}

# An offensive word counts as targeted if a second-person pronoun is within this many words.
TARGETING_WINDOW_WORDS = 4

# Window size for the peak offensive-word count, which keeps long texts from diluting a short burst of abuse.
BURST_WINDOW_WORDS = 100

COUNT_FEATURES = (*SEED_WORDS, *STRENGTH_TIERS, "offensive", "aimed")
RATE_FEATURES = (
    *COUNT_FEATURES,
    "second_person",
    "capitals",
    "exclamations",
    "questions",
    "punctuation",
    "obfuscated",
)
FEATURES = (
    "words",
    "burst",
    "strongest",
    *(f"{name}_count" for name in COUNT_FEATURES),
    *(f"{name}_rate" for name in RATE_FEATURES),
)


class WordForms:
    """The raw, punctuation-trimmed, deobfuscated and stemmed forms of the distinct words in a batch."""

    def __init__(self, words: Words):
        self.written = words.spellings.cast(pa.string())
        self.trimmed = pc.utf8_trim(pc.utf8_lower(self.written), PUNCTUATION)
        self.obfuscated = pc.match_substring_regex(self.trimmed, OBFUSCATION_PATTERN)
        obfuscated_words = self.trimmed.filter(self.obfuscated).to_pylist()
        deobfuscated_words = [
            re.sub(r"(.)\1\1+", r"\1", word.translate(DEOBFUSCATION_TABLE))
            for word in obfuscated_words
        ]
        self.plain = pc.replace_with_mask(
            self.trimmed, self.obfuscated, pa.array(deobfuscated_words, pa.string())
        )
        self.stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.plain, 0, STEM_LETTERS), "", "-"
        )

    def among(self, word_list: str) -> np.ndarray:
        """Return a mask of words found in `word_list`, including "s" plurals of entries longer than three letters."""
        forms = pa.array(
            [
                word + suffix
                for word in word_list.split()
                for suffix in ("", "s" * (len(word) > 3))
            ]
        )
        return pc.is_in(self.plain, forms).to_numpy(zero_copy_only=False)


def compute_term_stats(texts: pa.Array, group_ids: np.ndarray) -> pa.Table:
    """Return document frequency (`docs`) and a 64-bit preceding-word hash bitset (`contexts`) per `term` and `group`."""
    words = Words(texts)
    forms = WordForms(words)
    terms, codes = dictionary_encode(pa.concat_arrays([forms.plain, forms.stems]))
    prev_word_hashes = np.where(
        np.diff(words.docs, prepend=-1) == 0, np.roll(words.hashes() >> 58, 1), 0
    )
    occurrences = pa.table(
        {
            "term": np.concatenate(
                [codes[words.codes], codes[len(forms.plain) + words.codes]]
            ),
            "doc": np.tile(words.docs, 2),
            "before": np.tile(np.int64(1) << prev_word_hashes.astype(np.int64), 2),
        }
    )
    occurrences = occurrences.append_column(
        "group", pa.array(group_ids[occurrences["doc"].to_numpy()])
    )
    grouped = occurrences.group_by(["term", "group"], use_threads=False)
    stats = grouped.aggregate([("doc", "count_distinct"), ("before", "distinct")])
    contexts = stats["before_distinct"].combine_chunks()
    context_bitsets = np.diff(
        sizes_to_offsets(contexts.flatten().to_numpy())[contexts.offsets.to_numpy()]
    )
    columns = [
        terms.take(stats["term"]),
        stats["group"],
        stats["doc_count_distinct"],
        context_bitsets,
    ]
    return pa.table(columns, names=["term", "group", "docs", "contexts"])


@dataclass(frozen=True)
class Lexicon:
    """Learned terms and their strengths. Row `n` of `strengths` excludes fold `n`; the last row uses all folds."""

    terms: pa.Array
    strengths: np.ndarray

    def features(self, texts: pa.Array, folds: np.ndarray | None = None) -> pa.Array:
        """Compute `FEATURES` for each full text, using out-of-fold term strengths if `folds` is given."""
        words = Words(texts)
        forms = WordForms(words)
        fold_index = -1 if folds is None else folds[words.docs]
        strengths = np.pad(self.strengths, [(0, 0), (0, 1)])
        word_strength, stem_strength = (
            strengths[
                fold_index,
                pc.index_in(terms, self.terms).fill_null(-1).to_numpy()[words.codes],
            ]
            for terms in (forms.plain, forms.stems)
        )
        strength = np.maximum(word_strength, stem_strength)

        signals = {
            name: values[words.codes]
            for name, values in _compute_word_features(forms).items()
        }
        signals |= {
            name: strength >= threshold for name, threshold in STRENGTH_TIERS.items()
        }
        signals["offensive"] = np.any(
            [signals[name] for name in (*SEED_WORDS, "medium")], axis=0
        )
        offensive_idx = np.flatnonzero(signals["offensive"])
        signals["aimed"] = np.zeros(len(strength), bool)
        signals["aimed"][offensive_idx] = (
            _count_near(
                words, offensive_idx, signals["second_person"], TARGETING_WINDOW_WORDS
            )
            > 0
        )
        burst_counts = np.zeros(len(strength), np.int32)
        burst_counts[offensive_idx] = _count_near(
            words, offensive_idx, signals["offensive"], BURST_WINDOW_WORDS // 2
        )

        word_counts = np.diff(words.bounds)
        sums = {
            name: _aggregate_per_text(np.add, words, signals[name])
            for name in RATE_FEATURES
        }
        maxima = [
            _aggregate_per_text(np.maximum, words, values)
            for values in (burst_counts, strength)
        ]
        rates = [sums[name] / np.maximum(word_counts, 1) for name in RATE_FEATURES]
        matrix = np.column_stack(
            [word_counts, *maxima, *(sums[name] for name in COUNT_FEATURES), *rates]
        )
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES)).cast(
            pa.list_(pa.float64())
        )


def _compute_word_features(forms: WordForms) -> dict[str, np.ndarray]:
    """Compute the label-independent features of each distinct word."""
    raw_words = forms.written
    surface_features = {
        "capitals": pc.and_(
            pc.utf8_is_upper(raw_words), pc.greater(pc.utf8_length(forms.trimmed), 1)
        ),
        "exclamations": pc.count_substring(raw_words, "!"),
        "questions": pc.count_substring(raw_words, "?"),
        "punctuation": pc.subtract(
            pc.utf8_length(raw_words), pc.utf8_length(forms.trimmed)
        ),
        "obfuscated": forms.obfuscated,
    }
    keyword_masks = {
        name: forms.among(words)
        for name, words in {**SEED_WORDS, "second_person": SECOND_PERSON}.items()
    }
    return keyword_masks | {
        name: values.to_numpy(zero_copy_only=False)
        for name, values in surface_features.items()
    }


def _count_near(
    words: Words, positions: np.ndarray, flagged: np.ndarray, distance: int
) -> np.ndarray:
    """Count the flagged words within `distance` words of each position, without crossing text boundaries."""
    doc_indices = words.docs[positions]
    flagged = np.flatnonzero(flagged)
    start = np.maximum(positions - distance, words.bounds[doc_indices])
    end = np.minimum(positions + distance + 1, words.bounds[doc_indices + 1])
    return np.searchsorted(flagged, end) - np.searchsorted(flagged, start)


def _aggregate_per_text(
    ufunc: np.ufunc, words: Words, values: np.ndarray
) -> np.ndarray:
    """Aggregate sparse per-word values into a sum or maximum for each text."""
    result = np.zeros(len(words.bounds) - 1)
    positions = np.flatnonzero(values > 0)
    ufunc.at(result, words.docs[positions], values[positions].astype(np.float64))
    return result

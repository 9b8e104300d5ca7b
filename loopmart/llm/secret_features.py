"""Feature extraction for the secret tagger: token shape, neighbouring tokens and file type.

A token is a run of letters and digits, so a key such as ``sk_live_...`` spans several tokens.
"""

import numpy as np
import pandas as pd

from loopmart.llm.words import Words, byte_class

# Words that precede a credential, form its prefix, or precede a similar-looking non-secret.
CUE_WORDS = (
    "access api apikey auth authorization basic bearer credential key pass passphrase passwd"
    " password private pwd secret session token"
    " gho ghp glpat hf live npm sk xoxb xoxp"
    " build class color commit date file host http https id name order path port request url user"
    " uuid version"
).split()
# Prefixes of some well-known key formats.
KEY_PREFIXES = (b"AIz", b"AKI", b"ASI", b"eyJ")

_LOWER, _UPPER, _DIGIT = 1, 2, 4
_TOKEN_CHAR_CLASSES = (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[g-zG-Z]", rb"[\x80-\xFF]")
_BLANK, _ASSIGNS = 1 | 2, 4
_SEPARATOR_CHAR_CLASSES = (
    rb"[ \t]",
    rb"[\n\r]",
    rb"[:=]",
    rb"[\"'`]",
    rb"[-_+/]",
    rb"\.",
    rb"@",
)
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48)
_LENGTH_BUCKETS = np.searchsorted(
    _LENGTH_BUCKET_BOUNDS, np.arange(max(_LENGTH_BUCKET_BOUNDS) + 1), side="right"
)
_MAX_TRANSITIONS = 7
_CUE_INDEX = pd.Index(
    [int.from_bytes(word.encode()[:8], "little") for word in CUE_WORDS], "uint64"
)

_VALUES_PER_FEATURE_TYPE = 512
_N_FEATURE_TYPES = 13
N_FEATURES = _N_FEATURE_TYPES * _VALUES_PER_FEATURE_TYPE


def _build_byte_flags(patterns: tuple[bytes, ...]) -> np.ndarray:
    return sum(byte_class(pattern) << bit for bit, pattern in enumerate(patterns))


_BYTE_FLAGS = (
    _build_byte_flags(_TOKEN_CHAR_CLASSES) | _build_byte_flags(_SEPARATOR_CHAR_CLASSES)
).astype(np.uint8)
_BYTE_CASES = (
    _build_byte_flags(_TOKEN_CHAR_CLASSES) & (_LOWER | _UPPER | _DIGIT)
).astype(np.uint8)


def extract_token_features(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return token features, one row per feature type, and a mask of tokens after whitespace."""
    flags = tokens.look_up(_BYTE_FLAGS)
    char_classes, sep_after = (
        np.bitwise_or.reduceat(flags, tokens.edges).reshape(-1, 2).T.astype("i2")
    )
    length_bucket = _LENGTH_BUCKETS.astype("i2").take(
        tokens.ends - tokens.starts, mode="clip"
    )
    shape = length_bucket << len(_TOKEN_CHAR_CLASSES) | char_classes

    case = tokens.look_up(_BYTE_CASES)
    transition_offsets = np.flatnonzero(
        (case[1:] != case[:-1]) & (case[1:] > 0) & (case[:-1] > 0)
    )
    n_transitions = np.bincount(
        tokens.ends.searchsorted(transition_offsets), minlength=len(tokens)
    )

    leading_bytes = tokens.leading_bytes()
    lowercased = leading_bytes | (leading_bytes & np.uint64(0x4040404040404040)) >> 1
    cue = (_CUE_INDEX.get_indexer(lowercased) + 1).astype("i2")
    prefix_codes = [int.from_bytes(prefix, "little") for prefix in KEY_PREFIXES]

    def lag(values: np.ndarray, default: int = 0) -> np.ndarray:
        shifted = np.append(values.dtype.type(0), values)
        shifted[tokens.offsets] = default
        return shifted[:-1]

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.append(values, values.dtype.type(0))
        shifted[tokens.offsets] = 0
        return shifted[1:]

    sep_before = lag(sep_after, default=_BLANK)
    cue_before = lag(cue)
    is_assigned = sep_before & _ASSIGNS > 0
    token_counts = np.diff(tokens.offsets)
    is_config_file = tokens.count(is_assigned) * 10 > token_counts
    is_numeric_file = tokens.count(char_classes & _DIGIT > 0) * 5 > token_counts
    file_type = np.repeat(
        (2 * is_config_file + is_numeric_file).astype("i2"), token_counts
    )
    feature_rows = [
        shape,
        length_bucket * (_MAX_TRANSITIONS + 1)
        + np.minimum(n_transitions, _MAX_TRANSITIONS),
        length_bucket * 2
        + np.isin(
            (leading_bytes & 0xFFFFFF).astype(np.int32), prefix_codes, kind="sort"
        ),
        cue,
        sep_before,
        sep_after,
        length_bucket * 2 + (sep_before & _BLANK > 0) + 32 * (sep_after & _BLANK > 0),
        cue_before * 2 + is_assigned,
        lag(cue_before),
        lead(cue),
        lag(shape),
        lead(shape) * (sep_after & _BLANK == 0),
        file_type << len(_TOKEN_CHAR_CLASSES) | char_classes,
    ]
    features = np.array(feature_rows, np.int16)
    features += np.arange(0, N_FEATURES, _VALUES_PER_FEATURE_TYPE, np.int16)[:, None]
    return features, sep_before & _BLANK > 0

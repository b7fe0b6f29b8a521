"""Pre-tokenization: split texts into pieces that a tokenizer encodes independently."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


def split_texts(texts: pa.Array, pattern: regex.Pattern) -> list[pa.Array]:
    """Return the matches of `pattern` in each text, using Arrow's Unicode definitions of letters and digits.

    The `regex` package adopts new Unicode versions long before tokenizers do. Letters and digits known only
    to `regex` are matched as symbols, which is how tokenizers treat unassigned code points.
    """
    replacements, unsupported_pattern = _unsupported_unicode_chars()

    def split_text(text: str, has_unsupported: bool) -> list[str]:
        if not has_unsupported:
            return pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in pattern.finditer(text.translate(replacements))
        ]

    unsupported_flags = pc.match_substring_regex(texts, unsupported_pattern).to_pylist()
    return [
        pa.array(pieces, pa.string())
        for pieces in map(split_text, texts.to_pylist(), unsupported_flags)
    ]


@cache
def _unsupported_unicode_chars() -> tuple[dict[int, str], str]:
    """Return a table mapping letters and digits unknown to Arrow to a symbol, and an RE2 class that matches them."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    # Include the last code point, which is never assigned, so the character class cannot be empty.
    code_points = np.array(
        [
            *map(
                ord,
                alnum_chars.filter(
                    pc.invert(pc.utf8_is_alnum(alnum_chars))
                ).to_pylist(),
            ),
            sys.maxunicode,
        ]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return (
        dict.fromkeys(code_points.tolist(), "\N{REPLACEMENT CHARACTER}"),
        f"[{ranges}]",
    )

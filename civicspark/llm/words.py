"""Words as several operators see them: lower-cased, with punctuation and digits as blanks.

Where numbers and short passages matter, ``full_words`` keeps what ``plain_words`` leaves out.
"""

from __future__ import annotations

import re
import unicodedata

_BLANKED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return (text or "").lower().encode("utf-8", "replace").translate(_BLANKED).split()


#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, written without blanks between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003fffd"
_SIGNS = "-+*/^=<>%×÷−"
_BETWEEN = "".join(re.escape(chr(c)) for c in range(1 << 16) if unicodedata.category(chr(c)) == "Cc" or unicodedata.category(chr(c))[0] in "PSZ")
_FULL_WORD = re.compile(f"[^{_BETWEEN}{UNSPACED}]+|[{UNSPACED}]|(?:(?<=[0-9)])|(?<=[0-9)] ))[{_SIGNS}](?= ?[0-9(])")


def full_words(text: str | None) -> list[str]:
    """Words and numbers, signs between numbers, and single characters of scripts without blanks."""
    return _FULL_WORD.findall((text or "").lower())


def is_figure(word: str) -> bool:
    """Whether a word of ``full_words`` is a sign or has a digit."""
    return word in _SIGNS or any(c.isdigit() for c in word)

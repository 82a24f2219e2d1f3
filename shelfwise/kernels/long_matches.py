"""Match Java regexes on texts too long for Java, using an engine that keeps state on the heap."""

from __future__ import annotations

import pyarrow as pa
import regex

MATCH_TIMEOUT_SECONDS = 10.0

_LINE_TERMINATORS = r"\n\r\x85\u2028\u2029"
# Java's shorthand character classes, which are narrower than Python's.
_CHARACTER_CLASSES = {
    "d": "0-9",
    "w": "a-zA-Z0-9_",
    "s": r"\t-\r\x20",
    "h": r"\t\x20\xa0\u1680\u180e\u2000-\u200a\u202f\u205f\u3000",
    "v": r"\n-\r\x85\u2028\u2029",
}
_END_ANCHOR_PATTERN = rf"(?=(?:\r\n|[{_LINE_TERMINATORS}])?\Z)"
_TOKEN_PATTERN = regex.compile(r"\\Q(.*?)(?:\\E|\Z)|\\x\{(\w+)\}|\\.|.", regex.DOTALL)
_INLINE_FLAGS_PATTERN = regex.compile(r"\(\?([a-zA-Z-]+)[:)]")


def match_long_texts(texts: pa.Array, queries: pa.Array) -> pa.Array:
    """Return whether each query matches in its text, ignoring case, or null if evaluation fails."""
    return pa.array(map(_try_match, texts.to_pylist(), queries.to_pylist()), pa.bool_())


def _try_match(text: str, query: str) -> bool | None:
    dotall = query.startswith("(?s)")
    # Any other flag would change the meaning of the translated tokens.
    if set("".join(_INLINE_FLAGS_PATTERN.findall(query.removeprefix("(?s)")))) - set(
        "iu-"
    ):
        return None
    try:
        pattern = regex.compile(f"(?V1i-f){_translate_java_regex(query, dotall)}")
        return pattern.search(text, timeout=MATCH_TIMEOUT_SECONDS) is not None
    except (regex.error, TimeoutError, MemoryError):
        return None


def _translate_java_regex(query: str, dotall: bool) -> str:
    replacements = {
        "$": _END_ANCHOR_PATTERN,
        r"\Z": _END_ANCHOR_PATTERN,
        r"\z": r"\Z",
        ".": "." if dotall else f"[^{_LINE_TERMINATORS}]",
    }
    parts, class_depth = [], 0
    for match in _TOKEN_PATTERN.finditer(query):
        token = match[0]
        quoted = match[1]
        code_point = match[2]
        if quoted is not None or code_point:
            token = regex.escape(chr(int(code_point, 16)) if code_point else quoted)
        elif token[1:].lower() in _CHARACTER_CLASSES:
            token = f"[{'^' * token.isupper()}{_CHARACTER_CLASSES[token[1].lower()]}]"
        elif token in "[]":
            class_depth = class_depth + 1 if token == "[" else max(class_depth - 1, 0)
        elif not class_depth:
            token = replacements.get(token, token)
        parts.append(token)
    return "".join(parts)

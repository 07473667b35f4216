"""Typed content parts and a visitor that renders them as ChatML.

    <|im_start|>user
    What is in <|image_0|>?<|im_end|>

Every control token starts with `<|`. In message text, a backslash is inserted between these two
characters, so message content cannot inject a turn marker or an attachment placeholder.
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_NEEDS_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")
_TURN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape control tokens in the text. Already escaped sequences get an additional backslash."""
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return _ESCAPED.sub("<", text)


def parse_turns(chatml: str) -> list[tuple[str, str]]:
    """Parse ChatML into a (role, unescaped text) pair per turn. Placeholders are left unchanged."""
    return [
        (unquote(role), unescape(content)) for role, content in _TURN.findall(chatml)
    ]


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: "Text") -> None: ...

    def visit_image(self, part: "Image") -> None: ...

    def visit_audio(self, part: "Audio") -> None: ...

    def visit_document(self, part: "Document") -> None: ...


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {
    None: Text,
    "text": Text,
    "image": Image,
    "audio": Audio,
    "document": Document,
}


def typed_part(fields: Mapping) -> Part:
    """Build a content part from a record. A missing `type` maps to Text, an unknown one to Document."""
    part_cls = _PART_TYPES.get(fields.get("type"), Document)
    return part_cls(*map(fields.get, part_cls._fields))


@dataclass(frozen=True)
class TokenRates:
    """Rates for estimating an attachment's token count. `unmeasured` is the fallback for unknown sizes."""

    patch_pixels: int = 28
    per_audio_second: float = 25.0
    per_page: int = 800
    unmeasured: int = 256


def _are_valid_sizes(*sizes: float | None) -> bool:
    return all(size is not None and 0 < size < math.inf for size in sizes)


class ConversationFormatter:
    """Builds a ChatML conversation one turn at a time. Offsets are in code points.

    loss_spans    start and stop offsets of the text spans included in the training loss
    attachments   placeholder, position, type, uri and expanded token count of each non-text part
    plain         the text between control tokens, to be counted by a tokenizer
    other_tokens  one token per turn marker, plus the expanded attachment tokens
    """

    def __init__(self, rates: TokenRates, loss_roles: Iterable[str]):
        self._rates = rates
        self._learnt_roles = set(loss_roles)
        self._written: list[str] = []
        self.length = 0
        self._unwritten: list[str] = []
        self._learning = False
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, int, str, str | None, int]] = []
        self.plain = [""]
        self.other_tokens = 0

    @property
    def text(self) -> str:
        return "".join(self._written)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Append a turn. The role is percent-encoded, so it can't inject newlines or control tokens."""
        self._learning = role in self._learnt_roles
        self._write_control(TURN_START, tokens=1)
        self._write_plain(quote(role, safe="") + "\n")
        for part in parts:
            part.accept(self)
        self._finish_text()
        self._write_control(TURN_END, tokens=1)
        self._write_plain("\n")

    def visit_text(self, part: Text) -> None:
        self._unwritten.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        dims = (part.width, part.height)
        patch_size = self._rates.patch_pixels
        tokens = (
            math.prod(math.ceil(dim / patch_size) for dim in dims)
            if _are_valid_sizes(*dims)
            else None
        )
        self._attach("image", part.uri, tokens)

    def visit_audio(self, part: Audio) -> None:
        tokens = (
            math.ceil(float(part.seconds) * self._rates.per_audio_second)
            if _are_valid_sizes(part.seconds)
            else None
        )
        self._attach("audio", part.uri, tokens)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            part.pages * self._rates.per_page if _are_valid_sizes(part.pages) else None,
        )

    def _attach(self, part_type: str, uri: str | None, tokens: int | None) -> None:
        self._finish_text()
        placeholder = f"<|{part_type}_{len(self.attachments)}|>"
        tokens = tokens or self._rates.unmeasured
        self.attachments.append((placeholder, self.length, part_type, uri, tokens))
        self._write_control(placeholder, tokens)

    def _finish_text(self) -> None:
        """Flush buffered text parts, escaping them together since a control token could span parts."""
        text, self._unwritten = escape("".join(self._unwritten)), []
        if text and self._learning:
            self.loss_spans.append((self.length, self.length + len(text)))
        self._write_plain(text)

    def _write_plain(self, text: str) -> None:
        self._written.append(text)
        self.length += len(text)
        self.plain[-1] += text

    def _write_control(self, control_token: str, tokens: int) -> None:
        self._written.append(control_token)
        self.length += len(control_token)
        self.other_tokens += tokens
        self.plain.append("")

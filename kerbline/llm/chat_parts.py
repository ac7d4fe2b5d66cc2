"""Typed content parts of a chat turn, and a visitor that renders them with a chat template."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

PART_TYPE = (
    "STRUCT<kind: STRING, text: STRING, uri: STRING, "
    "width: INT, height: INT, milliseconds: BIGINT, pages: INT>"
)
MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and attachment token costs for a model.

    Text and roles are escaped by doubling backslashes and inserting a backslash after the first
    character of each ``reserved`` string. This prevents marker injection and is reversible.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|says|>"
    turn_end: str = "<|end|>"
    placeholder: str = "<|{kind}:{number}|>"
    # The prefix of this template's markers, plus the markers of other common templates.
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    patch_pixels: int = 28
    audio_frame_milliseconds: int = 40
    page_tokens: int = 256

    def __post_init__(self):
        markers = self.turn_start, self.role_end, self.turn_end, self.placeholder
        if not all(marker.startswith(self.reserved) for marker in markers):
            raise ValueError("Every marker must start with a reserved string")
        if any(len(string) < 2 or "\\" in string for string in self.reserved):
            raise ValueError(
                "A reserved string has two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Escape backslashes and reserved strings in ``text``."""
        patterns = (
            f"{re.escape(string[0])}(?={re.escape(string[1:])})"
            for string in self.reserved
        )
        return re.sub("|".join([r"\\", *patterns]), r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and content of each turn, leaving attachment placeholders in place."""
        for turn in formatted.split(self.turn_start)[1:]:
            role, content = turn.removesuffix(self.turn_end).split(self.role_end)
            yield self.unescape(role), self.unescape(content)


@dataclass(frozen=True)
class Text:
    """A plain text part."""

    text: str | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    """An image attachment, counted as one token per patch."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    """An audio attachment, counted as one token per frame."""

    uri: str | None
    milliseconds: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    """A document attachment, counted as a fixed number of tokens per page."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
PART_CLASSES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_part(record: Mapping[str, Any]) -> Part:
    """Parse a ``PART_TYPE`` struct into a part. A null or empty kind defaults to text."""
    part_class = PART_CLASSES.get(record["kind"] or "text")
    if part_class is None:
        raise ValueError(
            f"A part is one of {', '.join(PART_CLASSES)}, not {record['kind']}"
        )
    return part_class(*(record.get(field.name) for field in fields(part_class)))


class Flattener:
    """Visitor that renders chat turns into a single string and collects its metadata.

    Attributes:
        loss_spans: spans included in the training loss, as code point offsets into the text.
        attachments: metadata and position of each placeholder; each kind is numbered from 1.
        plain_texts: text segments between markers, whose token counts require a tokenizer.
    """

    def __init__(self, template: ChatTemplate):
        self.n_turns = 0
        self.length = 0
        self.loss_spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []
        self.plain_texts: list[str] = []
        self._template = template
        self._written: list[str] = []
        self._unescaped: list[str] = []
        self._numbers: Counter[str] = Counter()
        self._is_learned = False

    @property
    def text(self) -> str:
        """The rendered text of all turns added so far."""
        return "".join(self._written)

    @property
    def fixed_tokens(self) -> int:
        """The token count of markers (one each) and expanded attachments."""
        attachment_tokens = sum(
            attachment["n_tokens"] for attachment in self.attachments
        )
        return MARKERS_PER_TURN * self.n_turns + attachment_tokens

    def add_turn(self, role: str, parts: Sequence[Part]) -> None:
        """Append one turn."""
        template = self._template
        self._is_learned = role in template.learned_roles
        self.plain_texts.append(template.escape(role))
        self._write(template.turn_start + self.plain_texts[-1] + template.role_end)
        for part in parts:
            part.accept(self)
        self._write_texts()
        self._write(
            template.turn_end, learned=self._is_learned and template.learn_turn_end
        )
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        # Escape adjacent text parts together, since their concatenation could form a marker.
        self._unescaped.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        patch_size = self._template.patch_pixels
        self._attach(
            "image",
            part.uri,
            _count_units(part.width, patch_size)
            * _count_units(part.height, patch_size),
        )

    def visit_audio(self, part: Audio) -> None:
        n_frames = _count_units(
            part.milliseconds, self._template.audio_frame_milliseconds
        )
        self._attach("audio", part.uri, n_frames)

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _count_units(part.pages, 1) * self._template.page_tokens,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self._write_texts()
        self._numbers[kind] += 1
        number, start = self._numbers[kind], self.length
        self._write(self._template.placeholder.format(kind=kind, number=number))
        span = {"start": start, "end": self.length}
        self.attachments.append(
            {"kind": kind, "number": number, "uri": uri, **span, "n_tokens": n_tokens}
        )

    def _write_texts(self) -> None:
        if text := self._template.escape("".join(self._unescaped)):
            self.plain_texts.append(text)
            self._write(text, learned=self._is_learned)
        self._unescaped.clear()

    def _write(self, text: str, *, learned: bool = False) -> None:
        if learned:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self._written.append(text)
        self.length += len(text)


def _count_units(size: int | None, unit_size: int) -> int:
    """Return the number of units needed to cover ``size``, or 1 if it is zero or unknown."""
    return max(1, math.ceil((size or 0) / unit_size))

"""Conversations as training texts, laid out by a small template language.

A template is compiled once per task: its source becomes a syntax tree, parts without a
variable are computed ahead, and what remains becomes nested Python closures that write a
conversation piece by piece.  The language can only read what it is given.  It has no
calls, no attributes of Python objects and no loops but the one over the messages:

* ``{{ value }}`` writes a value, with control strings in it escaped;
* ``{% for message in messages %} ... {% endfor %}`` is written for every message and
  offers ``loop.index`` (from 1), ``loop.first`` and ``loop.last``;
* ``{% if value %}``, ``{% elif value %}``, ``{% else %}`` and ``{% endif %}`` choose;
* ``{% generation %} ... {% endgeneration %}`` marks text that a model learns to write.

Values are ``'text'``, ``12``, ``true``, ``false``, ``message.role`` and ``message.text``,
joined by ``~``, compared by ``==`` and ``!=``, and combined by ``not``, ``and`` and ``or``.
A minus sign inside a tag (``{%-``, ``-%}``) removes the white space next to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

#: A piece of output and whether a model learns it, or None where a part may end.
Pieces = Iterator[tuple[str, bool] | None]

TURNS = (
    "{% for message in messages %}<|turn|>{{ message.role }}<|says|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}<|end|>\n{% endfor %}"
)
#: Strings that common tokenizers read as control tokens.
CONTROLS = (
    *("<|turn|>", "<|says|>", "<|end|>"),
    *("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"),
)
#: Characters of output after which a new part starts.
PART_CHARS = 1 << 20

_TAGS = re.compile(r"(\s*\{%-|\s*\{\{-|\{%|\{\{)(.*?)(-%\}\s*|-\}\}\s*|%\}|\}\})", re.S)
_TOKENS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?)|(==|!=|[~()]))")
_WRITTEN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>", re.S)


class TemplateError(ValueError):
    """A template that the language does not allow."""


@dataclass(frozen=True)
class Controls:
    """Escapes control strings: a backslash follows their first character."""

    strings: tuple[str, ...] = CONTROLS

    def escape(self, text: str) -> str:
        starts = "|".join(map(re.escape, self.strings))
        return re.sub(rf"\\|(?=(?:{starts})).", lambda m: m[0] + "\\", text, flags=re.S)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)


# ---------------------------------------------------------------- syntax tree

# An expression is ("value", x), ("name", path) or (operator, operand, ...); a statement is
# ("write", expression), ("text", string), ("if", [(condition, body)]), ("for", name, body)
# or ("generation", body).


def _expression(source: str) -> tuple:
    """Parse an expression; operators bind in the order ~, comparison, not, and, or."""
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        match = _TOKENS.match(source, at)
        if not match:
            raise TemplateError(f"cannot read {source[at:]!r}")
        tokens.append(match.groups())
        at = match.end()
    tokens.reverse()

    def next_is(*wanted: str) -> bool:
        return bool(tokens) and (tokens[-1][2] in wanted or tokens[-1][3] in wanted)

    def joined(operators: Sequence[str], operand: Callable[[], tuple]) -> tuple:
        tree = operand()
        while next_is(*operators):
            taken = tokens.pop()
            tree = _folded((taken[2] or taken[3], tree, operand()))
        return tree

    def single() -> tuple:
        if not tokens:
            raise TemplateError(f"{source!r} ends too early")
        text, number, name, sign = tokens.pop()
        if text is not None:
            return "value", text[1:-1]
        if number is not None:
            return "value", int(number)
        if name in ("true", "false"):
            return "value", name == "true"
        if name is not None and name not in ("and", "or", "not"):
            return "name", name
        if sign != "(":
            raise TemplateError(f"unexpected {name or sign!r} in {source!r}")
        tree = either()
        if not next_is(")"):
            raise TemplateError(f"missing ) in {source!r}")
        tokens.pop()
        return tree

    def denied() -> tuple:
        if next_is("not"):
            tokens.pop()
            return _folded(("not", denied()))
        return joined(("==", "!="), lambda: joined("~", single))

    def either() -> tuple:
        return joined(("or",), lambda: joined(("and",), denied))

    tree = either()
    if tokens:
        raise TemplateError(f"{source!r} goes on after its end")
    return tree


_OPERATORS: dict[str, Callable] = {
    "~": lambda a, b: f"{a}{b}",
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def _folded(tree: tuple) -> tuple:
    """An operator whose operands are all known becomes its value."""
    operator, *operands = tree
    if all(operand[0] == "value" for operand in operands):
        return "value", _OPERATORS[operator](*(operand[1] for operand in operands))
    return tree


def parse(source: str) -> list[tuple]:
    """The template's statements, with constant parts computed and joined."""
    pieces, at = [], 0
    for match in _TAGS.finditer(source):
        opened, inside, closed = match.groups()
        if ("%" in opened) != ("%" in closed):
            raise TemplateError(f"tag {match[0]!r} closes another way than it opens")
        pieces += [("text", source[at : match.start()]), ("%" if "%" in opened else "write", inside.strip())]
        at = match.end()
    pieces.append(("text", source[at:]))
    pieces.reverse()
    loops = 0

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nonlocal loops
        body: list[tuple] = []

        def add(statement: tuple) -> None:
            if statement[0] == "text" and body and body[-1][0] == "text":
                statement = "text", body.pop()[1] + statement[1]
            if statement != ("text", ""):
                body.append(statement)

        while pieces:
            kind, inside = pieces.pop()
            if kind == "text":
                add((kind, inside))
                continue
            if kind == "write":
                tree = _expression(inside)
                add(("text", str(tree[1])) if tree[0] == "value" else ("write", tree))
                continue
            word, _, rest = inside.partition(" ")
            if word in ends:
                return body, inside
            if word == "if":
                branches, closing = [], inside
                while closing != "endif":
                    condition = ("value", True) if closing == "else" else _expression(closing.partition(" ")[2])
                    inner, closing = block(("endif",) if closing == "else" else ("elif", "else", "endif"))
                    if condition[0] != "value" or condition[1]:
                        branches.append((condition, inner))
                if branches and branches[0][0][0] == "value":
                    for statement in branches[0][1]:
                        add(statement)
                elif branches:
                    add(("if", branches))
            elif word == "for" and re.fullmatch(r"\w+ in messages", rest.strip()):
                loops += 1
                if loops > 1:
                    raise TemplateError("messages can be gone through only once")
                add(("for", rest.split()[0], block(("endfor",))[0]))
            elif inside == "generation":
                add(("generation", block(("endgeneration",))[0]))
            else:
                raise TemplateError(f"unknown or misplaced tag {inside!r}")
        if ends:
            raise TemplateError(f"missing tag {ends[-1]!r}")
        return body, ""

    return block(())[0]


# ------------------------------------------------------------------- closures


def _value(tree: tuple) -> Callable[[dict], object]:
    kind, *rest = tree
    if kind == "value":
        return lambda names: rest[0]
    if kind == "name":
        name, _, field = rest[0].partition(".")

        def read(names: dict) -> object:
            if name not in names or (field and field not in names[name]):
                raise TemplateError(f"{rest[0]} is not known here")
            return names[name][field] if field else names[name]

        return read
    operands = [_value(operand) for operand in rest]
    if kind == "and":
        return lambda names: operands[0](names) and operands[1](names)
    if kind == "or":
        return lambda names: operands[0](names) or operands[1](names)
    operator = _OPERATORS[kind]
    return lambda names: operator(*(operand(names) for operand in operands))


def _writer(body: list[tuple], controls: Controls, learned: bool = False) -> Callable[[dict], Pieces]:
    steps = [_statement(statement, controls, learned) for statement in body]

    def write(names: dict) -> Pieces:
        for step in steps:
            yield from step(names)

    return write


def _statement(statement: tuple, controls: Controls, learned: bool) -> Callable[[dict], Pieces]:
    kind, *rest = statement
    if kind == "text":
        return lambda names: iter([(rest[0], learned)])
    if kind == "write":
        value = _value(rest[0])
        return lambda names: iter([(controls.escape(str(value(names))), learned)])
    if kind == "generation":
        return _writer(rest[0], controls, True)
    if kind == "if":
        branches = [(_value(condition), _writer(body, controls, learned)) for condition, body in rest[0]]

        def choose(names: dict) -> Pieces:
            for condition, write in branches:
                if condition(names):
                    return write(names)
            return iter(())

        return choose
    name, write = rest[0], _writer(rest[1], controls, learned)

    def repeat(names: dict) -> Pieces:
        messages = iter(names["messages"])
        message, index = next(messages, None), 1
        while message is not None:
            after = next(messages, None)
            loop = {"index": index, "first": index == 1, "last": after is None}
            yield from write({**names, name: message, "loop": loop})
            yield None
            message, index = after, index + 1

    return repeat


def compile_template(source: str, controls: Controls = Controls()) -> Callable[[Iterable[dict]], Pieces]:
    """A function that writes a conversation's messages, each with ``role`` and ``text``.

    It reads the messages once and one ahead, so a conversation can be of any length.
    """
    if any(not string or string[1:2] == "\\" or string[0] == "\\" for string in controls.strings):
        raise TemplateError("a control string cannot start with a backslash or have one second")
    write = _writer(parse(source), controls)
    return lambda messages: write({"messages": messages})


# ----------------------------------------------------------------- Spark jobs


def _parts(pieces: Pieces, part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """Gather pieces to parts of about ``part_chars``, with the spans that a model learns."""
    texts, spans, size, fresh = [], [], 0, True
    for piece in pieces:
        if piece is None:
            if size >= part_chars:
                yield "".join(texts), spans
                texts, spans, size, fresh = [], [], 0, False
            continue
        text, learned = piece
        if learned and text:
            if spans and spans[-1]["end"] == size:
                spans[-1]["end"] += len(text)
            else:
                spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
    if size or fresh:
        yield "".join(texts), spans


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, 256).columns))


def _conversations(batches: Iterator[pa.RecordBatch], result: Callable[[Iterator[tuple]], Iterable[tuple]], columns: list) -> Iterator[pa.RecordBatch]:
    """Map the rows of each conversation, which stand together, to rows of ``columns``."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field(0), *columns])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    held, size = [], 0
    for conv_id, rows in groupby(_rows(chain([first], batches)), key=lambda row: row[0]):
        for row in result(rows):
            held.append((conv_id, *row))
            size += 64 + sum(len(value) for value in row if isinstance(value, str))
            if size >= PART_CHARS:
                yield batch(held)
                held, size = [], 0
    if held:
        yield batch(held)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(
    messages: DataFrame, template: str = TURNS, controls: Controls = Controls(), part_chars: int = PART_CHARS
) -> DataFrame:
    """Write every conversation with ``template``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Messages go by ``turn``, nulls first; equal turns by role, then text, and
    repeated rows stay repeated.  A null role or text is empty.  Rows with a null
    ``conv_id`` are one conversation.

    Returns ``conv_id``, ``part`` (from 0), ``text`` and ``learned``, the spans of the
    text that a model learns (code points, end exclusive).  Only conversations of over
    ``part_chars`` characters have several parts, each with whole messages, in order.
    """
    parse(template)  # a faulty template fails here, not in a task
    conv_type = messages.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compile_template(template, controls)

        def parts(rows: Iterator[tuple]) -> Iterator[tuple]:
            pieces = compiled({"role": role or "", "text": text or ""} for _, role, text in rows)
            return ((part, *content) for part, content in enumerate(_parts(pieces, part_chars)))

        return _conversations(batches, parts, [("part", pa.int32()), ("text", pa.string()), ("learned", _SPANS)])

    return (
        messages.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(write, f"conv_id {conv_type}, part int, text string, learned array<struct<start: long, end: long>>")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What stands in conversations written with ``TURNS``, one row each.

    ``formatted`` is a result of ``format_conversations``, or a stored one with each
    conversation's parts together and in order.  Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (of role, line feed, text and line feed of every turn),
    ``loss_chars`` and ``loss_sha256`` (of all text that a model learns) and
    ``formatted_chars``.  Digests are of unescaped texts.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for _, text, spans in rows:
            chars += len(text)
            for turn in _WRITTEN.finditer(text):
                n_turns += 1
                turns.update("".join(f"{Controls.unescape(field)}\n" for field in turn.groups()).encode())
            for span in spans:
                answer = Controls.unescape(text[span["start"] : span["end"]])
                loss_chars += len(answer)
                learned.update(answer.encode())
        yield n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = {name: "string" if name.endswith("sha256") else "long" for name in names}
    columns = [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in types.items()]
    conv_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "text", "learned").mapInArrow(
        lambda batches: _conversations(batches, digests, columns),
        ", ".join([f"conv_id {conv_type}", *(f"{name} {kind}" for name, kind in types.items())]),
    )

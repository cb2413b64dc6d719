"""Format conversations with a small template language, compiled once per task.

A template is text with ``{{ value }}`` and ``{% for x in xs %}``, ``{% if a == b %}``,
``{% elif %}``, ``{% else %}``, ``{% generation %}`` and their ``end`` forms.  Values are
names, ``name.field``, quoted strings, ``a + b`` and ``value | escape``.  There are no
calls, and fields are only looked up in the data, so a template can reach nothing else.
The source is parsed into a tree, constant parts are folded, and every node becomes a
Python closure.  Text written inside ``generation`` is what a model is trained on; its
spans are returned beside the formatted conversation.

``escape`` breaks control strings inside a text by a backslash after their first
character, and doubles real backslashes, so ``unescape`` restores every text.

Turns are put in order of their number, ties by role and text; repeated rows stay.  Null
roles and texts count as empty.  A conversation is one value, so its turns meet in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("[INST]", "[/INST]", "</s>")
TURNS_TEMPLATE = ("{% for m in messages %}[INST]{{ m.role | escape }}[/INST]"
                  "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
                  "{% else %}{{ m.text | escape }}{% endif %}</s>{% endfor %}")

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROLS)) + ")(.)", re.DOTALL)
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_VALUE = re.compile(r"\s*(?:'([^']*)'|\"([^\"]*)\"|([A-Za-z_]\w*)(?:\.([A-Za-z_]\w*))?)\s*")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


class TemplateError(ValueError):
    """The template is not well formed."""


class Output:
    """Formatted text so far, and the spans written inside ``generation``."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# The tree: ("text", s), ("name", n, field), ("join", a, b), ("escape", a), ("put", value),
# ("for", name, value, body), ("if", [(left, right, equal, body), ...], otherwise), ("generation", body).

def _parse_value(source: str) -> tuple:
    """A value; parts of it that are constant are folded into one text."""
    value, at = None, 0
    while True:
        m = _VALUE.match(source, at)
        if not m:
            raise TemplateError(f"not a value: {source!r}")
        quoted = m[1] if m[1] is not None else m[2]
        part = ("name", m[3], m[4]) if m[3] else ("text", quoted)
        at = m.end()
        while source[at:at + 1] == "|":
            name = re.compile(r"\|\s*escape\s*").match(source, at)
            if not name:
                raise TemplateError(f"unknown filter in {source!r}")
            part = ("text", escape(part[1])) if part[0] == "text" else ("escape", part)
            at = name.end()
        if value is None:
            value = part
        elif value[0] == part[0] == "text":
            value = ("text", value[1] + part[1])
        else:
            value = ("join", value, part)
        if at == len(source):
            return value
        if source[at] != "+":
            raise TemplateError(f"unexpected {source[at:]!r}")
        at += 1


def _parse_test(source: str) -> tuple:
    sides = re.split(r"(==|!=)", source)
    if len(sides) != 3:
        raise TemplateError(f"a test is `a == b` or `a != b`, not {source!r}")
    return _parse_value(sides[0]), _parse_value(sides[2]), sides[1] == "=="


def parse(template: str) -> list[tuple]:
    """The template's tree, with constants folded."""
    pieces = [p for p in _TAG.split(template) if p]

    def body(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{%"):
                tag = piece[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return nodes, tag
                if word == "for":
                    m = re.fullmatch(r"([A-Za-z_]\w*) in (.+)", rest)
                    if not m:
                        raise TemplateError(f"not a loop: {tag!r}")
                    nodes.append(("for", m[1], _parse_value(m[2]), body(("endfor",))[0]))
                elif word == "generation":
                    nodes.append(("generation", body(("endgeneration",))[0]))
                elif word == "if":
                    nodes += condition(rest)
                else:
                    raise TemplateError(f"unexpected {tag!r}")
                continue
            value = _parse_value(piece[2:-2]) if piece.startswith("{{") else ("text", piece)
            if value[0] == "text" and nodes and nodes[-1][0] == "put" and nodes[-1][1][0] == "text":
                value = ("text", nodes.pop()[1][1] + value[1])
            nodes.append(("put", value))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    def condition(rest: str) -> list[tuple]:
        branches, otherwise = [], []
        while True:
            left, right, equal = _parse_test(rest)
            inside, tag = body(("elif", "else", "endif"))
            constant = left[0] == right[0] == "text"
            if constant and (left[1] == right[1]) == equal:
                otherwise, decided = inside, True
            else:
                decided = False
                if not constant:
                    branches.append((left, right, equal, inside))
            while tag.startswith("elif") and decided:
                tag = body(("elif", "else", "endif"))[1]
            if tag == "else":
                last, _ = body(("endif",))
                otherwise = otherwise if decided else last
            if not tag.startswith("elif"):
                return [("if", branches, otherwise)] if branches else otherwise
            rest = tag[4:]

    return body(())[0]


def _value(node: tuple) -> Callable[[dict], object]:
    if node[0] == "text":
        return lambda names, text=node[1]: text
    if node[0] == "name":
        _, name, field = node
        return (lambda names: names[name]) if field is None else (lambda names: names[name][field])
    if node[0] == "escape":
        inner = _value(node[1])
        return lambda names: escape(str(inner(names)))
    left, right = _value(node[1]), _value(node[2])
    return lambda names: str(left(names)) + str(right(names))


def _block(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    steps = [_step(n) for n in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)
    return run


def _step(node: tuple) -> Callable[[dict, Output], None]:
    kind = node[0]
    if kind == "put":
        value = _value(node[1])
        return lambda names, out: out.write(str(value(names)))
    if kind == "generation":
        inside = _block(node[1])

        def generation(names: dict, out: Output) -> None:
            start = out.length
            inside(names, out)
            out.spans.append((start, out.length))
        return generation
    if kind == "for":
        name, items, inside = node[1], _value(node[2]), _block(node[3])

        def loop(names: dict, out: Output) -> None:
            for item in items(names):
                inside({**names, name: item}, out)
        return loop
    branches = [(_value(a), _value(b), equal, _block(inside)) for a, b, equal, inside in node[1]]
    otherwise = _block(node[2])

    def choose(names: dict, out: Output) -> None:
        for left, right, equal, inside in branches:
            if (left(names) == right(names)) == equal:
                return inside(names, out)
        otherwise(names, out)
    return choose


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to the formatted text and its generation spans."""
    run = _block(parse(template))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run({"messages": messages}, out)
        return "".join(out.parts), out.spans
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation formatted with TURNS_TEMPLATE."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(conversations: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted, spans (start and end of each generated part)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for batch in batches:
            done = [render(messages) for messages in batch.column("messages").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([t for t, _ in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "formatted", "spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("messages"))
            .mapInArrow(run, "conv_id long, formatted string, spans array<struct<start:long,end:long>>"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and spans.

    One row per conversation: conv_id, n_turns, turns_sha256 (role and text of every turn,
    each ended by a line feed), loss_chars and loss_sha256 (the unescaped text inside the
    spans) and formatted_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                trained = "".join(unescape(row["formatted"][s["start"]:s["end"]]) for s in row["spans"])
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": digest.hexdigest(),
                             "loss_chars": len(trained), "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
                             "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                 ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")

"""Chat formatting: a template compiler that renders conversations and marks generated text.

A template is text with three kinds of tags::

    {{ expression }}                          insert a value
    {% for name in expression %} {% endfor %}
    {% if expression %} {% elif expression %} {% else %} {% endif %}
    {% generation %} {% endgeneration %}      text that the model learns to produce

Expressions are constants, names, ``value.field``, comparisons, ``and``, ``or``,
``not``, ``+``, and filters written ``value | filter``.  Nothing else parses, so
a template can't call functions, reach attributes or loop without end.

Compilation parses the template into a syntax tree, folds its constants (fixed
text, decided branches), and turns each node into a Python closure.  Rendering
gives the text and the spans inside generation tags, the loss mask.

Texts may contain the template's own control strings.  The ``escape`` filter
writes a backslash after their first character (``<\\/s>``), and one more where
backslashes already stand there, so ``unescape`` restores every text exactly.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")

TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'user' %}[INST] {{ turn.text | escape }} [/INST]"
    "{% elif turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% else %}<s>{{ turn.role | escape }}[INST]{{ turn.text | escape }}</s>"
    "{% endif %}{% endfor %}")

_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|<s>(?P<role>.*?)\[INST\](?P<other>.*?)</s>|(?P<assistant>.*?)</s>", re.S)

_ESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_UNESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub("", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template isn't written in the template language."""


@dataclass
class Rendered:
    """Output under construction: its parts, its length and the spans of generated text."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Value = Callable[[dict], object]
Render = Callable[[dict, Rendered], None]


@dataclass(frozen=True)
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object

    def __call__(self, scope: dict) -> object:
        return self.value


_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
            ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


def _folded(function: Callable, *values: Value) -> Value:
    """``function`` of the values; computed now if all of them are constants."""
    if all(isinstance(value, Constant) for value in values):
        return Constant(function(*(value.value for value in values)))
    return lambda scope: function(*(value(scope) for value in values))


def expression(source: str) -> Value:
    """Compile an expression of the template language."""
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"can't read the expression {source.strip()!r}") from error


def _expression(node: ast.expr) -> Value:
    match node:
        case ast.Constant(value=value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=of, attr=name):
            return _folded(lambda value: value[name], _expression(of))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _folded(FILTERS[name], _expression(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _folded(operator.add, _expression(left), _expression(right))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _folded(_COMPARE[type(op)], _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            return _folded(operator.not_, _expression(value))
        case ast.BoolOp(op=op, values=values):
            return _choice([_expression(value) for value in values], isinstance(op, ast.Or))
    raise TemplateError(f"{ast.unparse(node)!r} isn't part of the template language")


def _choice(values: list[Value], stop_at: bool) -> Value:
    """``and`` (``stop_at`` false) or ``or`` of the values, which ends at the first that decides."""
    def choose(scope: dict) -> object:
        value = None
        for each in values:
            value = each(scope)
            if bool(value) == stop_at:
                break
        return value

    return Constant(choose({})) if all(isinstance(value, Constant) for value in values) else choose


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Insert:
    value: Value


@dataclass(frozen=True)
class Loop:
    name: str
    over: Value
    body: tuple


@dataclass(frozen=True)
class Branch:
    test: Value
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)


def parse(template: str) -> tuple:
    """The template's syntax tree, with constants folded."""
    tokens = iter([token for token in _TAG.split(template) if token])
    body, end = _block(tokens)
    if end:
        raise TemplateError(f"{end!r} closes nothing")
    return body


def _block(tokens: Iterator[str]) -> tuple[tuple, str]:
    """Nodes up to the tag that ends the block, and that tag's text."""
    nodes: list = []
    for token in tokens:
        if token.startswith("{{"):
            value = expression(token[2:-2])
            nodes.append(Text(str(value.value)) if isinstance(value, Constant) else Insert(value))
        elif not token.startswith("{%"):
            nodes.append(Text(token))
        else:
            tag = token[2:-2].strip()
            word, _, rest = tag.partition(" ")
            if word == "for":
                name, _, over = rest.partition(" in ")
                if not name.strip().isidentifier() or not over:
                    raise TemplateError(f"can't read {tag!r}")
                nodes.append(Loop(name.strip(), expression(over), _closed(tokens, "endfor")))
            elif word == "if":
                nodes += _branch(tokens, rest)
            elif tag == "generation":
                nodes.append(Generation(_closed(tokens, "endgeneration")))
            else:
                return _merged(nodes), tag
    return _merged(nodes), ""


def _closed(tokens: Iterator[str], by: str) -> tuple:
    body, end = _block(tokens)
    if end != by:
        raise TemplateError(f"expected {by!r}, found {end or 'the end'!r}")
    return body


def _branch(tokens: Iterator[str], test: str) -> list:
    """An ``if`` with what follows it; a test known now leaves only the branch it takes."""
    value = expression(test)
    body, end = _block(tokens)
    if end.startswith("elif "):
        otherwise = tuple(_branch(tokens, end[5:]))
    elif end == "else":
        otherwise = _closed(tokens, "endif")
    elif end == "endif":
        otherwise = ()
    else:
        raise TemplateError(f"expected 'endif', found {end or 'the end'!r}")
    if isinstance(value, Constant):
        return list(body if value.value else otherwise)
    return [Branch(value, body, otherwise)]


def _merged(nodes: list) -> tuple:
    """Neighbouring fixed texts as one."""
    merged: list = []
    for node in nodes:
        if merged and isinstance(node, Text) and isinstance(merged[-1], Text):
            merged[-1] = Text(merged[-1].text + node.text)
        else:
            merged.append(node)
    return tuple(merged)


def _closure(nodes: tuple) -> Render:
    """One closure that renders the nodes in order."""
    steps = tuple(_step(node) for node in nodes)
    if len(steps) == 1:
        return steps[0]

    def render(scope: dict, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return render


def _step(node) -> Render:
    match node:
        case Text(text=text):
            return lambda scope, out: out.add(text)
        case Insert(value=value):
            return lambda scope, out: out.add(str(value(scope)))
        case Loop(name=name, over=over, body=body):
            each = _closure(body)

            def loop(scope: dict, out: Rendered) -> None:
                for item in over(scope):
                    each({**scope, name: item}, out)

            return loop
        case Branch(test=test, body=body, otherwise=otherwise):
            yes, no = _closure(body), _closure(otherwise)
            return lambda scope, out: yes(scope, out) if test(scope) else no(scope, out)
        case Generation(body=body):
            inside = _closure(body)

            def generation(scope: dict, out: Rendered) -> None:
                start = out.length
                inside(scope, out)
                out.spans.append((start, out.length))

            return generation
    raise TypeError(node)


def compile_template(template: str = TEMPLATE) -> Callable[[list[dict]], Rendered]:
    """A function that renders a conversation, a list of turns with ``role`` and ``text``."""
    render = _closure(parse(template))

    def conversation(turns: list[dict]) -> Rendered:
        out = Rendered()
        render({"turns": turns}, out)
        return out

    return conversation


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation that the default ``TEMPLATE`` rendered."""
    turns = []
    for turn in _TURN.finditer(formatted):
        if turn["user"] is not None:
            turns.append(("user", turn["user"]))
        elif turn["role"] is not None:
            turns.append((turn["role"], turn["other"]))
        else:
            turns.append(("assistant", turn["assistant"]))
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of each conversation.

    ``turns`` has conv_id, turn, role and text; turns are in order of ``turn``,
    and equal ones in order of role and text.  Null roles and texts are empty.
    Repeated rows are repeated turns.  ``loss_spans`` are the [start, end)
    positions, in code points, of the text inside generation tags.
    """
    @F.arrow_udf("struct<formatted:string,loss_spans:array<struct<start:bigint,end:bigint>>>")
    def rendered(conversations: pa.Array) -> pa.Array:
        render = compile_template(template)
        rows = []
        for conversation in conversations:
            out = render(conversation.as_py())
            rows.append({"formatted": "".join(out.parts), "loss_spans": [{"start": a, "end": b} for a, b in out.spans]})
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(
            pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("")).alias(name)

    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text")))).alias("_turns"))
            .select("conv_id", rendered("_turns").alias("_out")).select("conv_id", "_out.*"))

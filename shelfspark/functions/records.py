"""Per-body record extraction: declarative HTML profiles and strict JSON helpers.

Everything here runs inside Arrow-batched Python tasks (see
``shelfspark.operators.extract``); Spark partitions the bodies and does all the
joining, grouping and ordering around it.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from shelfspark.functions import html

BOM = "\ufeff"


@dataclass(frozen=True)
class Field:
    """One output column of an HTML profile.

    ``path`` is a chain of selectors from the record, each taking the first match
    inside the previous one (empty: the record itself). ``nth`` picks among all
    matches of the last step instead (1-based; negative counts from the end).
    ``take`` is ``"text"`` (all descendant text), ``"@name"`` (an attribute) or
    ``"exists"`` (``"1"`` when the element is there). ``missing`` is the value
    when the element is absent.
    """

    name: str
    path: tuple[str, ...] = ()
    take: str = "text"
    nth: int = 1
    missing: str | None = None


@dataclass(frozen=True)
class HtmlProfile:
    """Where the records of one page type are and which fields they carry.

    ``container`` is a chain of selectors from the document, first match each
    (empty: the whole document); a page without the container yields no records.
    ``records`` selects records among the container's descendants, or among its
    direct children when ``direct`` is set. Records are numbered 1, 2, ... in
    document order (``item_pos``).
    """

    name: str
    container: tuple[str, ...]
    records: str
    fields: tuple[Field, ...] = field(default_factory=tuple)
    direct: bool = False

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def _pick(record: html.Element, spec: Field):
    if not spec.path:
        element = record
    elif spec.nth == 1:
        element = html.find_path(record, spec.path)
    else:
        parent = html.find_path(record, spec.path[:-1]) if len(spec.path) > 1 else record
        matches = html.find_all(parent, spec.path[-1])
        index = spec.nth - 1 if spec.nth > 0 else len(matches) + spec.nth
        element = matches[index] if 0 <= index < len(matches) else None
    if element is None:
        return spec.missing
    if spec.take == "text":
        return html.text(element)
    if spec.take == "exists":
        return "1"
    if spec.take.startswith("@"):
        return element.get(spec.take[1:])
    raise ValueError(f"unknown field kind {spec.take!r}")


def profile_records(profile: HtmlProfile, body: str | None) -> list[tuple]:
    """Records of one body as tuples ``(item_pos, *fields)``."""
    if not body:
        return []
    return records_in(profile, html.parse(body))


def multi_profile_records(profiles: tuple[tuple[str, HtmlProfile], ...], body: str | None,
                          width: int) -> list[tuple]:
    """Parses a body once and applies several profiles: ``(kind, item_pos, f1, ..., f<width>)``.

    Every body also gives one ``("page", 0, None, ...)`` record, so pages without
    any record still appear.
    """
    out = [("page", 0) + (None,) * width]
    if not body:
        return out
    root = html.parse(body)
    for kind, profile in profiles:
        for rec in records_in(profile, root):
            out.append((kind, *rec) + (None,) * (width + 1 - len(rec)))
    return out


def records_in(profile: HtmlProfile, root: html.Element) -> list[tuple]:
    """Records of an already parsed document."""
    container = html.find_path(root, profile.container) if profile.container else root
    if container is None:
        return []
    if profile.direct:
        records = html.child_elements(container, profile.records)
    else:
        records = html.find_all(container, profile.records)
    return [
        (pos, *[_pick(record, spec) for spec in profile.fields])
        for pos, record in enumerate(records, start=1)
    ]


def strip_bom(body: str | None) -> str | None:
    """Removes one leading U+FEFF, as JSON payloads sometimes carry it."""
    if body is not None and body.startswith(BOM):
        return body[1:]
    return body


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def is_strict_json(body: str | None) -> bool:
    """True when the text (one leading U+FEFF ignored) is one valid RFC 8259 value.

    Rejects trailing data, single quotes, leading zeros, raw control characters and
    the NaN / Infinity extensions.
    """
    if body is None:
        return False
    try:
        _parse_json(strip_bom(body))
    except ValueError:
        return False
    return True


class _Number(str):
    """A JSON number kept as its source text."""


def _parse_json(text: str):
    """The value of a JSON text of any depth, numbers kept as text; ValueError if it is not JSON."""
    try:
        return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant)
    except RecursionError:
        return _parse_deep_json(text)


_SPACE = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(r'"(?:[^"\\\x00-\x1f]|\\.)*"|[-+.\w]+')


def _parse_deep_json(text: str):
    """Like ``json.loads``, with a list of open containers in place of recursion."""
    root: list = []
    open_containers: list = [root]
    keys: list = [None]
    wanted, place = "value", _SPACE.match(text).end()
    while place < len(text):
        sign, top = text[place], open_containers[-1]
        if sign in "}]" and wanted in ("next", "first " + sign) and len(open_containers) > 1 and isinstance(top, dict) == (sign == "}"):
            open_containers.pop()
            keys.pop()
            wanted, place = "next", place + 1
        elif sign == "," and wanted == "next" and len(open_containers) > 1:
            wanted, place = "key" if isinstance(top, dict) else "value", place + 1
        elif wanted in ("key", "first }"):
            found = _SCALAR.match(text, place)
            if sign != '"' or not found:
                raise ValueError(f"no key at {place}")
            keys[-1] = json.loads(found[0])
            place = _SPACE.match(text, found.end()).end()
            if text[place:place + 1] != ":":
                raise ValueError(f"no colon at {place}")
            wanted, place = "value", place + 1
        elif wanted in ("value", "first ]"):
            if sign in "{[":
                value, place = {} if sign == "{" else [], place + 1
            else:
                found = _SCALAR.match(text, place)
                if not found:
                    raise ValueError(f"no value at {place}")
                value, place = _parse_json(found[0]), found.end()
            if isinstance(top, dict):
                top[keys[-1]] = value
            else:
                top.append(value)
            wanted = "next"
            if sign in "{[":
                open_containers.append(value)
                keys.append(None)
                wanted = "first " + ("}" if sign == "{" else "]")
        else:
            raise ValueError(f"unexpected {sign} at {place}")
        place = _SPACE.match(text, place).end()
    if len(open_containers) > 1 or wanted != "next":
        raise ValueError("the text ends too early")
    return root[0]


def _write_json(value) -> str:
    """Compact JSON of a value of any depth."""
    parts: list[str] = []
    stack: list = [value]
    while stack:
        item = stack.pop()
        if isinstance(item, _Raw):
            parts.append(item)
        elif isinstance(item, dict):
            inner = [x for key, held in item.items() for x in (_Raw(","), _Raw(json.dumps(key, ensure_ascii=False) + ":"), held)]
            stack += [_Raw("}"), *reversed(inner[1:]), _Raw("{")]
        elif isinstance(item, list):
            inner = [x for held in item for x in (_Raw(","), held)]
            stack += [_Raw("]"), *reversed(inner[1:]), _Raw("[")]
        else:
            parts.append(json.dumps(item, ensure_ascii=False))
    return "".join(parts)


class _Raw(str):
    """A piece of finished JSON text."""


def _json_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return _write_json(value)


def load_json(body: str | None):
    """Parses a body after one leading U+FEFF, keeping numbers as their text; None if invalid."""
    if body is None:
        return None
    try:
        return _parse_json(strip_bom(body))
    except ValueError:
        return None


def json_array_records(body: str | None, array_key: str, keys: tuple[str, ...]) -> list[tuple]:
    """One ``(pos, *values)`` per object element of the top-level array ``array_key``.

    ``pos`` is the 1-based position in the array; non-object elements take a
    position but give no record. Values are strings, numbers as their JSON text,
    other values as compact JSON, and null when absent or null.
    """
    doc = load_json(body)
    if not isinstance(doc, dict):
        return []
    items = doc.get(array_key)
    if not isinstance(items, list):
        return []
    return [
        (pos, *[_json_text(item.get(k)) for k in keys])
        for pos, item in enumerate(items, start=1)
        if isinstance(item, dict)
    ]


def embedded_first_text(body: str | None, json_key: str, sel: str) -> list[tuple]:
    """Text of the first ``sel`` element in the HTML fragment held in a JSON string field.

    Returns one record ``(1, text)``; text is null when the field is absent, is not
    a string, or has no such element.
    """
    doc = load_json(body)
    fragment = doc.get(json_key) if isinstance(doc, dict) else None
    if not isinstance(fragment, str) or isinstance(fragment, _Number):
        return [(1, None)]
    return [(1, html.text(html.find(html.parse(fragment), sel)))]


def tree_nodes(body: str | None, list_key: str, name_path: tuple[str, ...], key_field: str,
               children_key: str, sep: str) -> list[tuple]:
    """Every node of a JSON category tree in pre-order: ``(node_pos, depth, path, key)``.

    ``path`` joins the names from the top node down with ``sep`` (null when a
    name on the way is missing); nodes that are not objects are skipped.
    """
    doc = load_json(body)
    top = doc.get(list_key) if isinstance(doc, dict) else None
    if not isinstance(top, list):
        return []
    out: list[tuple] = []
    stack = [(node, 1, None, True) for node in reversed(top)]
    while stack:
        node, depth, parent, parent_ok = stack.pop()
        if not isinstance(node, dict):
            continue
        name = node
        for step in name_path:
            name = name.get(step) if isinstance(name, dict) else None
        name = _json_text(name)
        ok = parent_ok and name is not None
        path = (name if depth == 1 else f"{parent}{sep}{name}") if ok else None
        out.append((len(out) + 1, depth, path, _json_text(node.get(key_field))))
        children = node.get(children_key)
        if isinstance(children, list):
            stack.extend((child, depth + 1, path, ok) for child in reversed(children))
    return out

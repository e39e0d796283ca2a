"""A plain-Python parser of INSERT lines, written independently of the Spark
one, used as the brute-force reference in the dump tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

TABLES = {
    "categories": [("category_id", int), ("category_name", str), ("description", str)],
    "customers": [("customer_id", int), ("customer_name", str), ("email", str), ("city", str), ("join_date", dt.date)],
    "products": [("product_id", int), ("product_name", str), ("category_id", int), ("price", Decimal), ("stock", int)],
    "orders": [("order_id", int), ("customer_id", int), ("product_id", int), ("quantity", int), ("order_date", dt.date), ("status", str)],
}
NUMBER = re.compile(r"[-+]?[0-9]+(\.[0-9]+)?")


class Reject(Exception):
    pass


class Cursor:
    def __init__(self, text):
        self.text, self.i = text, 0

    def spaces(self):
        while self.i < len(self.text) and self.text[self.i].isspace():
            self.i += 1

    def word(self, expected=None):
        self.spaces()
        start = self.i
        while self.i < len(self.text) and (self.text[self.i].isalnum() or self.text[self.i] == "_"):
            self.i += 1
        found = self.text[start:self.i]
        if not found or (expected and found.upper() != expected):
            raise Reject
        return found

    def peek(self):
        self.spaces()
        return self.text[self.i] if self.i < len(self.text) else ""

    def take(self, ch):
        if self.peek() != ch:
            raise Reject
        self.i += 1

    def value(self):
        self.spaces()
        t = self.text
        if t.startswith("'", self.i):
            out, j = [], self.i + 1
            while True:
                if j >= len(t):
                    raise Reject
                if t[j] == "'":
                    if t.startswith("''", j):
                        out.append("'")
                        j += 2
                        continue
                    self.i = j + 1
                    return ("str", "".join(out))
                out.append(t[j])
                j += 1
        if t[self.i:self.i + 4].upper() == "NULL":
            self.i += 4
            return ("null", None)
        m = NUMBER.match(t, self.i)
        if not m:
            raise Reject
        self.i = m.end()
        return ("num", m.group(0))


def parse(line: str):
    """None for a non-candidate line, "reject", or (table, [row dicts])."""
    text = line.strip(" \t\r")
    if text[:6].upper() != "INSERT":
        return None
    try:
        if not text.endswith(");"):
            raise Reject
        c = Cursor(text)
        c.word("INSERT")
        c.word("INTO")
        table = c.word()
        if table not in TABLES:
            raise Reject
        declared = [n for n, _ in TABLES[table]]
        columns = declared
        if c.peek() == "(":
            c.take("(")
            close = text.index(")", c.i)
            columns = [x.strip().lower() for x in text[c.i:close].split(",")]
            c.i = close + 1
            if len(set(columns)) != len(columns) or any(x not in declared for x in columns):
                raise Reject
        c.word("VALUES")
        rows = []
        while True:
            c.take("(")
            values = [c.value()]
            while c.peek() == ",":
                c.take(",")
                values.append(c.value())
            c.take(")")
            if len(values) != len(columns):
                raise Reject
            rows.append(dict(zip(columns, values)))
            if c.peek() == ",":
                c.take(",")
                continue
            break
        c.take(";")
        c.spaces()
        if c.i != len(text):
            raise Reject
        return table, rows
    except (Reject, ValueError):
        return "reject"


def typed(table: str, row: dict) -> tuple:
    out = []
    for name, kind in TABLES[table]:
        tag, raw = row.get(name, ("null", None))
        if raw is None:
            out.append(None)
        elif kind is str:
            out.append(raw)
        elif kind is int:
            out.append(int(raw) if re.fullmatch(r"[-+]?[0-9]+", raw.strip()) else None)
        elif kind is Decimal:
            try:
                d = Decimal(raw).quantize(Decimal("0.01"))
                out.append(d if abs(d) < 10000 else None)
            except InvalidOperation:
                out.append(None)
        else:
            try:
                out.append(dt.date.fromisoformat(raw))
            except ValueError:
                out.append(None)
    return tuple(out)


def expected(lines):
    """``({table: set of rows}, set of rejected line ids)`` for (id, line) pairs."""
    tables = {name: {} for name in TABLES}
    rejected = set()
    for line_id, line in lines:
        parsed = parse(line)
        if parsed is None:
            continue
        if parsed == "reject":
            rejected.add(line_id)
            continue
        table, rows = parsed
        for row in rows:
            values = typed(table, row)
            tables[table].setdefault(values[0], values)
    return {name: set(rows.values()) for name, rows in tables.items()}, rejected

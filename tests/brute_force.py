"""Row-by-row Python reference implementations of parsing and scoring, used to verify the Spark jobs."""

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from decimal import Decimal

from paysieve.fields import RECORD_FIELDS, UPLOAD_FIELDS

NULL_TOKENS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}
INVALID = object()


class TreeWalker:
    """Scores a row by computing its feature values and traversing every tree."""

    def __init__(self, features, nodes):
        self.slots = {slot["slot"]: slot for slot in features}
        self.nodes = {(node["tree_no"], node["node_no"]): node for node in nodes}
        self.trees = sorted({node["tree_no"] for node in nodes})

    def slot_value(self, row, slot_index):
        slot = self.slots[slot_index]
        value = row[slot["column_name"]]
        if slot["kind"] == "category":
            return float(value == slot["category"])
        return (
            slot["fill_value"] if value is None or math.isnan(value) else float(value)
        )

    def probability(self, row):
        margin = 0.0
        for tree_no in self.trees:
            node = self.nodes[tree_no, 0]
            while node["left_child"] >= 0:
                goes_left = self.slot_value(row, node["slot"]) <= node["threshold"]
                node = self.nodes[
                    tree_no, node["left_child" if goes_left else "right_child"]
                ]
            margin += node["tree_weight"] * node["node_value"]
        return 1 / (1 + math.exp(-2 * margin))

    def answer(self, row):
        probability = self.probability(row)
        return row["TransactionID"], probability, probability > 0.5


def left_join(transactions, identity):
    identity_by_id = defaultdict(list)
    for record in identity:
        identity_by_id[record["TransactionID"]].append(record)
    null_rows = [dict.fromkeys(identity[0])]
    return [
        record | row
        for row in transactions
        for record in identity_by_id.get(row["TransactionID"], null_rows)
    ]


def pairwise_auc(scored_rows):
    """Compute the AUC of (label, score) rows by comparing every positive with every negative."""
    positives, negatives = (
        [score for label, score in scored_rows if label == target] for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def distinct_requests(rows):
    return list({row["request_id"]: row for row in rows}.values())


@dataclass
class ParsedRecord:
    """Typed values parsed from a JSON record or CSV line, with ``INVALID`` marking those that failed to parse."""

    values: dict = field(default_factory=dict)
    malformed: bool = False

    @property
    def bad_fields(self):
        return sorted(name for name, value in self.values.items() if value is INVALID)

    @property
    def reason(self):
        return (
            "malformed" if self.malformed else "bad_field" if self.bad_fields else None
        )

    def complete(self, field_specs):
        return {
            name: self.values.get(name, spec.default)
            for name, spec in field_specs.items()
        }


def number(text, field_type):
    text = text.strip(" ")
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ) or math.isinf(float(text)):
        return INVALID
    if field_type == "double":
        return float(text)
    value = Decimal(text)
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else INVALID


def _parse_member(value, field_type):
    if value is None:
        return None
    if field_type == "string":
        return value if isinstance(value, str) else INVALID
    if isinstance(value, bool):
        return number(str(int(value)), field_type)
    return (
        number(str(value), field_type) if isinstance(value, (str, Decimal)) else INVALID
    )


def _reject_constant(constant):
    raise ValueError(constant)


def parse_body(body):
    try:
        payload = json.loads(
            body,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return ParsedRecord(malformed=True)
    if not isinstance(payload, dict):
        return ParsedRecord(malformed=True)
    typed_values = {
        name: _parse_member(value, RECORD_FIELDS[name].type)
        for name, value in payload.items()
        if name in RECORD_FIELDS
    }
    return ParsedRecord(payload | typed_values)


def split_cells(line):
    """Split a CSV line into cells, one character at a time. Return None if the quoting is invalid."""
    cells, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            cells.append("")
            state = "start"
        elif char == '"':
            if state == "bare":
                return None
            cells[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            cells[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else cells


def split_upload(content):
    """Return the header cells and (line number, cells) for each data line; cells is None for a malformed line."""
    lines = (content or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    numbered_lines = [
        (line_no, split_cells(line))
        for line_no, line in enumerate(lines, start=1)
        if line
    ]
    (_, header), *data = numbered_lines or [(0, None)]
    return header, [
        (line_no, cells if header and cells and len(cells) <= len(header) else None)
        for line_no, cells in data
    ]


def parse_upload(content):
    header, lines = split_upload(content)
    column_indexes = {
        name: header.index(name) for name in header or () if name in UPLOAD_FIELDS
    }
    for line_no, cells in lines:
        parsed = ParsedRecord(malformed=cells is None)
        for name, index in column_indexes.items() if cells else ():
            cell = cells[index] if index < len(cells) else ""
            field_type = UPLOAD_FIELDS[name].type
            value = cell if field_type == "string" else number(cell, field_type)
            parsed.values[name] = None if cell in NULL_TOKENS else value
        yield line_no, parsed


def record_responses(requests, model):
    """Return (request, (id, probability, flag)) for each accepted request."""
    parsed = ((request, parse_body(request["body"])) for request in requests)
    return [
        (request, model.answer(body.complete(RECORD_FIELDS)))
        for request, body in parsed
        if not body.reason
    ]


def upload_responses(uploads, model):
    """Return (upload, line number, (id, probability, flag)) for each accepted line."""
    return [
        (upload, line_no, model.answer(record.complete(UPLOAD_FIELDS)))
        for upload in uploads
        for line_no, record in parse_upload(upload["content"])
        if not record.reason
    ]

"""In-memory reference implementation of a Merkle manifest, built level by level."""

from hashlib import sha256
from itertools import groupby

from tests.support.tables import create_df

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_row(
    doc_id: int | None, text: str | None, lang: str | None = "en", source="web"
) -> dict:
    return dict(zip(FIELDS, (doc_id, source, lang, text and len(text) or None, text)))


def make_dataframe(spark, rows: list[dict]):
    return create_df(spark, SCHEMA, (tuple(map(row.get, FIELDS)) for row in rows))


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row[name] for name in FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def fold(node: str, proof: list[str]) -> str:
    for left, right in zip(proof[::2], proof[1::2]):
        node = digest(left, node, right)
    return node


def _build_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof += [
                "".join(nodes[start:position]),
                "".join(nodes[position + 1 : start + fan_out]),
            ]
        nodes = [digest(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
        positions = [position // fan_out for position in positions]
    return nodes[0], proofs


def build_rows_with_proofs(rows: list[dict], fan_out: int = 8) -> list[tuple]:
    """Return each row with its leaf hash, subroot, root and inclusion proof."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    subtrees = [_build_tree(list(map(leaf, group)), fan_out) for group in groups]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row, leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]

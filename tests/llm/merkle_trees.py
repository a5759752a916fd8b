"""Pure-Python reference implementation of Merkle trees, built level by level, for verifying manifests."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*values: object) -> str:
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def build_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's inclusion proof: the left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    sibling_groups[group_index][:position],
                    sibling_groups[group_index][position + 1 :],
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_manifest(leaves: list[tuple], arity: int = 3) -> Iterator[tuple]:
    """Yield each (key, group, leaf) row extended with its group's subroot, the overall root and its inclusion proof."""
    groups = defaultdict(list)
    for row in sorted(
        leaves, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        groups[row[1]].append(row)
    group_names = sorted(
        groups, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [
        build_tree([leaf for _, _, leaf in groups[name]], arity) for name in group_names
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], arity)
    for name, (subroot, proofs), subroot_proof in zip(
        group_names, subtrees, subroot_proofs, strict=True
    ):
        for row, proof in zip(groups[name], proofs, strict=True):
            yield *row, subroot, root, proof + subroot_proof

"""Reference graph algorithms based on a breadth-first search from every node."""

from collections import defaultdict


def compute_distances(edges):
    """Return the shortest path length from each node to every reachable node, including itself."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    result = {}
    for start in {node for edge in edges for node in edge}:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for target in successors[node] - distances.keys():
                distances[target] = distances[node] + 1
                queue.append(target)
        result[start] = distances
    return result


def find_cycles(edges):
    """Map each node on a cycle to its strongly connected component."""
    distances = compute_distances(edges)
    sccs = {
        node: {other for other in reachable if node in distances[other]}
        for node, reachable in distances.items()
    }
    return {
        node: scc for node, scc in sccs.items() if len(scc) > 1 or (node, node) in edges
    }


def components(edges):
    return {
        node: set(reachable)
        for node, reachable in compute_distances(
            {*edges, *((b, a) for a, b in edges)}
        ).items()
    }


def compute_layers(nodes, edges):
    """Map each node to its out-degree and topological layer."""
    dependencies = {node: set() for node in nodes}
    for source, target in edges:
        dependencies[source].add(target)
    layers = {}
    while ready := [
        node
        for node in nodes
        if node not in layers and dependencies[node] <= layers.keys()
    ]:
        layers.update(
            {
                node: max((layers[dep] + 1 for dep in dependencies[node]), default=0)
                for node in ready
            }
        )
    return {node: (len(dependencies[node]), layers.get(node)) for node in nodes}


def find_nearest_roots(edges):
    """Map each node to (depth, nearest root), or (None, None) if no root reaches it."""
    distances = compute_distances(edges)
    candidates = defaultdict(list)
    for root in distances.keys() - {target for _, target in edges}:
        for node, depth in distances[root].items():
            candidates[node].append((depth, root))
    return {node: min(candidates[node], default=(None, None)) for node in distances}

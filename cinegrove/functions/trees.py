"""Expressions over a decision tree stored as a ``nodes`` array (``sources.tables.TREE_NODES_TYPE``).

A node's ``node_no`` is its array index, and 0 is the root. ``feature``, ``threshold``, ``left_no``
and ``right_no`` are null for leaves. Values less than or equal to the threshold go left.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinegrove.functions.numbers import weighted_gini, share

_BAD_HUE, _GOOD_HUE = 0.08, 0.57


def node_rows(node: Column) -> Column:
    """Return the number of training movies at a node."""
    return node["bad_rows"] + node["good_rows"]


def good_share(node: Column) -> Column:
    """Compute the fraction of a node's training movies that are labeled good."""
    return share(node["good_rows"], node_rows(node))


def node_gini(node: Column) -> Column:
    """Compute a node's Gini impurity."""
    good_fraction = good_share(node)
    return 2 * good_fraction * (1 - good_fraction)


def node_class(node: Column) -> Column:
    """Return a node's majority class, or 0 on a tie."""
    return (node["good_rows"] > node["bad_rows"]).cast("int")


def _internal_nodes(nodes: Column) -> Column:
    return F.filter(nodes, lambda node: node["left_no"].isNotNull())


def impurity_decreases(nodes: Column) -> Column:
    """Return each split's ``feature`` and its ``decrease`` in weighted Gini impurity."""

    def impurity(node: Column) -> Column:
        return weighted_gini(node_rows(node), node["good_rows"])

    def compute_decrease(node: Column) -> Column:
        decrease = (
            impurity(node)
            - impurity(nodes[node["left_no"]])
            - impurity(nodes[node["right_no"]])
        )
        return F.struct(node["feature"].alias("feature"), decrease.alias("decrease"))

    return F.transform(_internal_nodes(nodes), compute_decrease)


def node_paths(nodes: Column) -> Column:
    """Return each node's path: ``T``, followed by ``L`` or ``R`` for every step from the root.

    Uses pointer jumping: every node starts with a link to its parent, and each pass doubles the
    distance a link spans. This reaches the root in O(log n) passes for a tree of any shape.
    """

    def make_link(node_no: Column, ancestor_no: Column, steps: Column) -> Column:
        return F.struct(
            node_no.alias("node_no"), ancestor_no.alias("above"), steps.alias("steps")
        )

    def make_child_links(node: Column) -> Column:
        directions = {"left_no": "L", "right_no": "R"}
        return F.array(
            *(
                make_link(node[c], node["node_no"], F.lit(s))
                for c, s in directions.items()
            )
        )

    def jump_pointers(links: Column, _: Column) -> Column:
        def extend_link(link: Column) -> Column:
            ancestor = links[link["above"]]
            return make_link(
                link["node_no"],
                ancestor["above"],
                F.concat(ancestor["steps"], link["steps"]),
            )

        return F.transform(links, extend_link)

    child_links = F.flatten(F.transform(_internal_nodes(nodes), make_child_links))
    links = F.sort_array(
        F.array_prepend(child_links, make_link(F.lit(0), F.lit(0), F.lit("")))
    )
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(nodes))))
    root_links = F.aggregate(passes, links, jump_pointers)
    return F.transform(root_links, lambda link: F.concat(F.lit("T"), link["steps"]))


def graphviz_source(nodes: Column) -> Column:
    """Render a tree as Graphviz DOT source, with nodes colored by class and purity."""

    def format_node(node: Column) -> Column:
        escaped_feature = F.regexp_replace(node["feature"], r'["\\]', r"\\$0")
        condition = F.concat(
            escaped_feature, F.lit(" <= "), node["threshold"].cast("string")
        )
        stats = F.format_string(
            r"gini %.3f\n%d bad, %d good",
            node_gini(node),
            node["bad_rows"],
            node["good_rows"],
        )
        return F.format_string(
            '%d [label="%s", fillcolor="%.2f %.2f 1.00"];',
            node["node_no"],
            F.concat_ws(r"\n", condition, stats),
            F.when(node_class(node) == 1, _GOOD_HUE).otherwise(_BAD_HUE),
            F.abs(good_share(node) - 0.5),
        )

    def format_edges(node: Column) -> Column:
        template = '%1$d -> %2$d [label="yes"]; %1$d -> %3$d [label="no"];'
        return F.format_string(
            template, node["node_no"], node["left_no"], node["right_no"]
        )

    return F.concat_ws(
        "\n",
        F.lit("digraph tree {\nnode [shape=box, style=filled];"),
        F.transform(nodes, format_node),
        F.transform(_internal_nodes(nodes), format_edges),
        F.lit("}"),
    )

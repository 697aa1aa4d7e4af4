SELECT package, dependency, valid_from, valid_to, version FROM graph_edges

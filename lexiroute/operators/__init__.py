"""DataFrame-to-DataFrame operators: text statistics, itemset mining, graph and flights."""

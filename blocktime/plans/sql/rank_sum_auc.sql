-- The Mann-Whitney statistic of a group whose rows have a mid_rank by margin.
(sum(mid_rank * is_delayed) - sum(is_delayed) * (sum(is_delayed) + 1) / 2)
/ nullif(sum(is_delayed) * sum(1 - is_delayed), 0)

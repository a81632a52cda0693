SELECT year, category, count(*) AS line_count, sum(profit)::DOUBLE AS profit FROM labelled_lines GROUP BY ALL

SELECT * EXCLUDE (_processing_date) REPLACE (profit::DOUBLE AS profit) FROM enriched_lines

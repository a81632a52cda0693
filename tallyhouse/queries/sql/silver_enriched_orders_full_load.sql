SELECT * REPLACE (profit::DOUBLE AS profit, TIMESTAMPTZ '2024-03-19 23:59:59+00' AS _processing_date) FROM facts

SELECT * REPLACE (profit::DOUBLE AS profit) FROM lines

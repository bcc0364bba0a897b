(${conform_wide_source})
UNION (${conform_two_table_source})
UNION (${conform_normalized_source})
UNION (${conform_external_source})

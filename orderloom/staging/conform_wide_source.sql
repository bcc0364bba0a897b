SELECT DISTINCT * FROM src1_wide

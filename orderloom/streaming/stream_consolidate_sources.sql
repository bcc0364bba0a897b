FROM (${consolidate_sources})

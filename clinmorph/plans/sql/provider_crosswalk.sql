-- Dense research provider ID per distinct provider text, NULL included.
WITH ${research_keys}
SELECT providerid_ide, providerid FROM xw_provider

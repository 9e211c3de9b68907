SELECT id, schema, name, aliases, program_ids, dataset FROM watchlist

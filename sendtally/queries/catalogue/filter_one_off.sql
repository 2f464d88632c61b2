SELECT id, name FROM campaigns WHERE regexp_matches(name, '^\p{Nd}{6}_.')

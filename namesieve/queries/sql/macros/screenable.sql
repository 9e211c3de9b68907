$1 IS NOT NULL AND contains($1, ' ')
    AND list_min(list_transform(string_split($1, ' '), lambda token: length(token))) >= 4

regexp_replace(lower(regexp_replace(STRIP($1), '[ \t\n\f\r]+', ' ', 'g')), '[^a-z0-9 ]', '', 'g')

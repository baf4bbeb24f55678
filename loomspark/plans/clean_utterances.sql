-- Messages without signatures, contractions, capitals and stray white space.
SELECT utterance_id,
       array_to_string(list_transform(
         list_filter(regexp_split_to_array(regexp_replace(text, '(?s)Sent from.*?([.!?][ \t\r\n]|\z)', ' ', 'g'), '[ \t\r\n]+'), lambda w: w <> ''),
         lambda w: CASE lower(w) WHEN 'can''t' THEN 'cannot' WHEN 'won''t' THEN 'will not' WHEN 'don''t' THEN 'do not'
                   WHEN 'i''m' THEN 'i am' WHEN 'it''s' THEN 'it is' ELSE lower(w) END), ' ') AS clean_text
FROM utterances

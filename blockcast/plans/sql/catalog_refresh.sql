WITH {listing}
SELECT month, seq_no, inf_seq, 'https://opendata.example.net/download?seq=' || seq_no || '&infSeq=' || inf_seq AS url,
       month NOT IN ('202401', '202402') AS pending
FROM firsts

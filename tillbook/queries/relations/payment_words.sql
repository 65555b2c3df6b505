payment_words AS (
    SELECT ['Credit', 'Cash', 'Card'] AS bases,
        ['Talabat', 'Insta', 'Carriage', 'Baqalaat', 'BEC', 'Jebly', 'PKG', 'HOMIEZ', 'Note',
         'Henlo', 'Feehla', 'Dalooni'] AS subtypes
)

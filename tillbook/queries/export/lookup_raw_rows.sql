FROM pos_export WHERE pos_name = 'Velmora' AND order_date = '2021-07-09'

"""Given names by which a person is recognized without a form of address.

Names that are more often other words (Will, Rose, April, Christian, Mercedes) are left out.
"""

from __future__ import annotations

KNOWN = {
    "f": """
        Adele Adriana Agnes Agnieszka Aisha Alessandra Alexandra Alice Alicia Alina Alison Amanda Amélie Amelia Amy Ana Anastasia Andrea
        Angela Angelika Anita Anja Anke Ann Anna Anne Annette Annie Antje Antonia Astrid Audrey Aurélie Ayşe Barbara Beata Beatrice Beatriz
        Berta Bettina Birgit Brigitte Britta Camille Carina Carla Carmen Carol Carolina Caroline Catherine Cécile Céline Chantal Charlotte
        Chiara Chloé Christa Christina Christine Cindy Clara Claire Claudia Concepción Cornelia Cristina Daniela Deborah Denise Diana Doris
        Dorothea Dorothy Edith Elena Eleanor Elisa Elisabeth Elizabeth Elke Ella Ellen Élodie Elsa Emilia Emily Emma Erika Esther Eva Evelyn
        Fatima Fernanda Fiona Francesca Franziska Françoise Frida Gabriela Gabriele Gertrud Gisela Giulia Greta Hanna Hannah Heike Helen
        Helena Hélène Helga Ida Ilse Inés Ines Ingrid Irene Irina Isabel Isabella Isabelle Jana Jane Janet Janine Jennifer Jessica Joanna
        Johanna Josefine Juana Judith Julia Juliana Julie Juliette Karen Karin Karla Katarina Katarzyna Kate Katharina Katherine Kathleen
        Katja Katrin Kerstin Kimberly Kirsten Larissa Laura Lea Léa Leah Lena Leonie Leticia Lina Linda Lisa Lise Louise Lucía Lucia Lucie
        Luisa Lydia Magdalena Małgorzata Manon Manuela Margaret Margarita Margarete María Maria Mariana Marianne Marie Marina Marion Marta
        Martha Martina Martine Mary Mathilde Megan Melanie Melissa Mia Michaela Michelle Mónica Monica Monika Monique Nadia Nadine
        Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Rachel Rebecca Regina Renate
        Rita Rosa Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah Silke Silvia Simone Sofía Sofia Sonja Sophia Sophie Stefanie
        Stephanie Susan Susana Susanne Svetlana Sylvia Sylvie Tamara Tanja Tatiana Teresa Theresa Ulrike Ursula Valentina Valérie Vanessa
        Vera Verónica Veronica Véronique Victoria Viktoria Wendy Yolanda Yvonne Zoe
        Александра Алина Алла Анастасия Ангелина Анна Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения
        Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария
        Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
    """.split(),
    "m": """
        Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alexei Alfonso Alfred Ali Álvaro
        Anders Andreas Andrés Andrew Andrzej Ángel Anthony Antoine Anton Antonio Antônio Arnaud Arthur Arturo Benjamin Benoît Bernard Bernd
        Björn Boris Brian Bruno Carl Carlos Charles Christoph Christophe Christopher Claude Claus Clemens Daniel Dave David Dennis
        Diego Dieter Dietmar Dimitri Dirk Dominik Donald Douglas Eduardo Edward Emil Emilio Emmanuel Enrique Eric Erich Erik Ernst Étienne
        Eugen Fabian Federico Felipe Felix Fernando Florian Francesco Francis Francisco Franck François Franz Fred Frédéric Frederick
        Friedrich Gabriel Gary Geoffrey George Georg Georges Gerald Gerard Gérard Gerhard Giovanni Giuseppe Gonzalo Gregor Gregory Guido
        Guillaume Guillermo Günter Günther Gustav Hans Harald Harold Hassan Heinrich Heinz Helmut Hendrik Henri Henry Herbert Hermann Horst
        Hugo Ian Ignacio Igor Ivan Jacob Jacques Jaime Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy Jérôme Jerry Jesús Jim Joachim
        Joe Joel Johann Johannes John Jonas Jonathan Jörg Jorge José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Kai
        Karl Karsten Keith Kenneth Kevin Klaus Konrad Kurt Kyle Lars Larry Laurent Lawrence Leo Leon Leonard Louis Luca Lucas Luis Ludwig
        Lukas Luke Magnus Manfred Manuel Marc Marcel Marco Marcos Marcus Mario Mark Markus Martin Mateo Mathieu Matthew Matthias Maurice
        Max Maximilian Mehmet Michael Michał Michel Miguel Mike Mikhail Mohamed Mohammed Moritz Muhammad Nathan Nicholas Nicolas Nikolai
        Nils Norbert Oliver Olivier Oscar Óscar Otto Pablo Paolo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Piotr
        Rafael Rainer Ralf Ralph Ramón Raúl Raymond René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald Rudolf
        Ryan Salvador Samuel Scott Sean Sebastian Sébastien Sergei Sergio Simon Stefan Stéphane Stephen Steve Steven Sven Terry Theodor
        Thierry Thomas Thorsten Tim Timothy Tobias Tom Tomás Tomasz Torsten Udo Ulrich Uwe Victor Vincent Vladimir Volker Walter Werner
        Wilhelm William Wolfgang Xavier Yannick Yves Zachary
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав
        Вячеслав Геннадий Георгий Григорий Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита
        Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Фёдор Юрий Ярослав
    """.split(),
}
GENDER = {name: gender for gender, names in KNOWN.items() for name in names}
